"""Test the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from spendmart.cli import EXIT_REFUSED, parse_job_options, main
from spendmart.jobs import discover_batch_jobs
from tests.building import make_commitment
from tests.comparing import to_tuples


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_batch_jobs()
    )


@pytest.mark.parametrize(
    ("job", "name", "text", "value"),
    [
        ("category_gross_profit", "min_profit", "9.50", Decimal("9.50")),
        ("classifier_usage", "types", "33", (33,)),
        ("product_recommendations", "before", "2024-01-01", date(2024, 1, 1)),
        ("dim_creditor", "location", "/marts/2024", "/marts/2024"),
    ],
)
def test_options_are_cast_to_type_of_default_value(job, name, text, value):
    assert parse_job_options(discover_batch_jobs()[job], [(name, text)]) == {
        name: value
    }


def test_unknown_option_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "customers_by_city", "--source", "anywhere", "--set", "minimum=1"])
    assert "min_customers" in capsys.readouterr().err


def test_run_writes_job_output(spark, source_of, tmp_path):
    source = source_of(empenhos=[make_commitment(1)])
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "audit_sample",
                "--source",
                source,
                "--set",
                "points=7",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert to_tuples(spark.read.parquet(output).select("id", "pontos")) == [(1, 7)]


def test_run_with_explain_prints_plan_and_first_rows(spark, source_of, capsys):
    assert (
        main(
            [
                "run",
                "classifier_usage",
                "--source",
                source_of(empenhos=[make_commitment(1)]),
                "--explain",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Physical Plan" in stdout and "3.3.90.30" in stdout


def test_rejected_load_reports_failed_rule(spark, source_of, tmp_path, capsys):
    source = source_of(empenhos=[make_commitment(1, codigo=None)])
    exit_code = main(
        [
            "load",
            "--source",
            source,
            "--mart",
            str(tmp_path / "mart"),
            "--unfit",
            "refuse-batch",
        ]
    )
    assert exit_code == EXIT_REFUSED
    assert "empenhos.obrigatorio (1)" in capsys.readouterr().err
