"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from spendmart.operators.rows import deduplicate_wide_rows
from spendmart.operators.sizing import estimate_cache_partitions
from spendmart.plans import (
    associations,
    audit,
    creditors,
    flatten,
    payments,
    quality,
    retail,
    sales_desk,
    spending,
)
from spendmart.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample, capsys, as_if_large):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)

    def get_physical_plan(job):
        job(spark, sample).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        flatten.classifier_usage,
        flatten.classifier_parts,
        spending.nature_rollup,
        quality.source_summary_reconciliation,
    ],
)
def test_json_is_parsed_in_single_plan_node(plan_of, job):
    assert sum("from_json" in node for node in plan_of(job).splitlines()) == 1


@pytest.mark.parametrize(
    "job",
    [
        flatten.commitment_classifiers,
        flatten.item_classifiers,
        flatten.commitment_items_preview,
    ],
)
def test_flattening_does_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(spending.net_commitments)
    assert "EqualTo(statusdocumento,CONTABILIZADO)" in plan
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == [
        "id",
        "ano",
        "codigoug",
        "statusdocumento",
        "tipoalteracao",
        "valor",
        "classificadores",
    ]


@pytest.mark.parametrize(
    "job", [sales_desk.people_directory, sales_desk.invoices_by_value]
)
def test_sorted_output_uses_single_range_shuffle(plan_of, job):
    assert re.findall(r"Exchange (\w+)", plan_of(job)) == ["rangepartitioning"]


def test_deduplicate_wide_rows_shuffles_by_id_only(plan_of):
    plan = plan_of(
        lambda spark, source: deduplicate_wide_rows(
            read_table(spark, source, "empenhos")
        )
    )
    assert (
        re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == ["id"]
        and plan.count("hashpartitioning") == 1
    )


@pytest.mark.parametrize(
    "job", [associations.classifier_cooccurrence, quality.json_key_profile]
)
def test_exploded_rows_are_not_regrouped_by_commitment(plan_of, job):
    plan_after_last_explode = plan_of(job).partition("Generate")[0]
    assert (
        "hashpartitioning(id#" not in plan_after_last_explode
        and "collect_list" not in plan_of(job)
    )


def test_small_cache_uses_default_parallelism(spark):
    assert (
        estimate_cache_partitions(spark.range(10))
        == spark.sparkContext.defaultParallelism
    )


def test_top_creditors_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(creditors.top_creditors_by_unit)
    )


@pytest.mark.parametrize(
    "job",
    [
        retail.invoice_statement,
        retail.category_gross_profit,
        retail.sales_by_city_month,
        payments.commitment_payments,
        spending.programme_drilldown,
        spending.unit_monthly_trend,
        quality.check_domain,
        audit.duplicate_commitments,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(plan_of, job):
    assert not re.search("Broadcast|Cartesian|Python", plan_of(job))
