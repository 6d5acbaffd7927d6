"""Data quality checks that detect violations of the mart's constraints in the sources before a load.

Unless a job says otherwise, all source rows are counted, including duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    inline,
    length,
    lit,
    map_entries,
    map_from_arrays,
    split,
    struct,
    transform,
    when,
    year,
)

from spendmart.functions.columns import value_counts
from spendmart.functions.commitments import (
    ANNULMENT,
    CANCELLED,
    EXPENSE_NATURE,
    JSON_COLUMNS,
    MODALITIES,
    NO_CHANGE,
    POSTED,
    CLASSIFIER_TYPE,
    classifier_code,
    elements_as_text,
    has_creditor,
    has_unit,
    is_posted,
    issue_date,
    posting_date,
)
from spendmart.functions.json_arrays import (
    JSON_FORMS,
    MALFORMED,
    OTHER_JSON,
    classify_json,
    json_type,
    infer_object_field_types,
)
from spendmart.functions.numbers import money_or_zero, parse_amount, parse_integer
from spendmart.functions.text import NULL_MARKER, is_tax_id
from spendmart.mart.calendar import calendar_years, year_span
from spendmart.mart.fitness import (
    COMMITMENT_WIDTHS,
    has_invalid_issue_date,
    has_invalid_posting_date,
    year_overflows,
)
from spendmart.operators.checks import (
    Key,
    RowRule,
    check_keys,
    check_references,
    check_rows,
)
from spendmart.operators.rows import deduplicate_by_id, with_computed_columns
from spendmart.sources.tables import Source, read_for_parsing, read_table
from spendmart.sources.views import PAYMENTS

# Expected unique keys, as (table, columns).
UNIQUE_KEYS = (
    ("empenhos", ["id"]),
    ("empenhos", ["codigoug", "codigo", "codparcela"]),
    ("unidade_gestora", ["codigo", "ano"]),
    (PAYMENTS, ["id"]),
    ("nota_fiscal", ["numero_nf"]),
    ("endereco", ["id_pessoa", "id_bairro"]),
)

# Expected foreign keys, as ((child table, columns), (parent table, columns)).
FOREIGN_KEYS = (
    (("empenhos", ["codigoug", "ano"]), ("unidade_gestora", ["codigo", "ano"])),
    ((PAYMENTS, ["codigone", "codigoug"]), ("empenhos", ["codigo", "codigoug"])),
    (("nota_fiscal", ["id_cliente"]), ("pessoa_fisica", ["id"])),
    (("nota_fiscal", ["id_vendedor"]), ("pessoa_fisica", ["id"])),
    (("item_nota_fiscal", ["id_produto"]), ("produto", ["id"])),
    (("item_nota_fiscal", ["id_nota_fiscal"]), ("nota_fiscal", ["id"])),
    (("produto", ["id_categoria"]), ("categoria", ["id"])),
)

# The parser for each numeric key, by JSON column.
JSON_NUMBER_PARSERS = {
    "classificadores": {CLASSIFIER_TYPE: parse_integer},
    "itens": {"valor": parse_amount},
    "produto": {
        "id": parse_integer,
        **dict.fromkeys(["quantidade", "precoUnitario", "precoTotal"], parse_amount),
    },
}


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in the source columns that populate required mart columns, among the applicable rows."""

    def not_null_rule(column: str, condition: str = "true") -> RowRule:
        return RowRule(column, f"{column} IS NOT NULL", condition)

    commitment_rules = [
        not_null_rule("codigoug"),
        *[
            not_null_rule(column, "codigoug IS NOT NULL")
            for column in ("codigo", "ano", "nomeug")
        ],
        not_null_rule("nomecredor", f"codigocredor <> '{NULL_MARKER}'"),
    ]
    registry_rules = [not_null_rule("titulo", "codigo IS NOT NULL")]
    return check_rows(
        "empenhos", read_table(spark, source, "empenhos"), commitment_rules
    ).unionByName(
        check_rows(
            "unidade_gestora",
            read_table(spark, source, "unidade_gestora"),
            registry_rules,
        )
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Check the keys in ``UNIQUE_KEYS`` for duplicate values. Nulls are treated as distinct."""
    return check_keys([_read_key(spark, source, *key) for key in UNIQUE_KEYS])


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Check ``FOREIGN_KEYS`` for orphaned rows, and check for posting dates outside the date dimension."""
    commitments = read_table(spark, source, "empenhos")
    # The date dimension covers whole years, so checking the year is equivalent to checking the date.
    posting_years = commitments.select(year(posting_date()).alias("datacontabilizacao"))
    calendar_reference = (
        Key("empenhos", posting_years, ["datacontabilizacao"]),
        Key("dim_tempo", calendar_years(year_span(commitments)), ["ano"]),
    )
    references = [
        (_read_key(spark, source, *child), _read_key(spark, source, *parent))
        for child, parent in FOREIGN_KEYS
    ]
    return check_references([calendar_reference, *references])


def check_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Return each commitment value outside its documented set or range, with its row count."""
    commitments = read_table(spark, source, "empenhos")
    year_range = (
        year_span(commitments).select(struct("first_year", "last_year")).scalar()
    )
    rules = {
        "modalidade": col("modalidade").isin(*MODALITIES),
        "statusdocumento": col("statusdocumento").isin(POSTED, CANCELLED),
        "tipoalteracao": col("tipoalteracao").isin(NO_CHANGE, ANNULMENT),
        "codigocredor": ~has_creditor() | is_tax_id("codigocredor"),
        "ano": col("ano").between(col("span.first_year"), col("span.last_year")),
    }
    invalid_values = [
        when(~is_valid, col(column).cast("string")).alias(column)
        for column, is_valid in rules.items()
    ]
    return (
        commitments.withColumn("span", year_range)
        .select(*invalid_values)
        .unpivot([], list(rules), "regra", "valor")
        .where(col("valor").isNotNull())
        .groupBy("regra", "valor")
        .agg(count("*").alias("violacoes"))
    )


def check_type_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid dates and numbers in scalar and JSON columns, and strings that exceed the mart's limits."""
    arrays = {
        column: elements_as_text(column, *keys)
        for column, keys in JSON_NUMBER_PARSERS.items()
    }
    commitments = with_computed_columns(read_for_parsing(spark, source), **arrays)

    def count_parse_failures(column: str, key: str) -> Column:
        parse = JSON_NUMBER_PARSERS[column][key]
        return F.sum(
            array_size(
                F.filter(
                    col(column)[key],
                    lambda text: text.isNotNull() & parse(text).isNull(),
                )
            )
        )

    violations = {
        "dataemissao": count_if(has_invalid_issue_date()),
        "datacontabilizacao": count_if(has_invalid_posting_date()),
        "ano": count_if(year_overflows()),
        **{
            column: count_if(length(column) > width)
            for column, width in COMMITMENT_WIDTHS.items()
        },
        **{
            f"{column}.{key}": count_parse_failures(column, key)
            for column, keys in JSON_NUMBER_PARSERS.items()
            for key in keys
        },
    }
    counts = map_from_arrays(lit(list(violations)), array(*violations.values()))
    return (
        commitments.agg(counts.alias("counts"))
        .select(explode("counts").alias("regra", "violacoes"))
        .fillna(0)
    )


def check_json_array(spark: SparkSession, source: Source) -> DataFrame:
    """Count each JSON column's values by form: null, empty array, non-empty array, other JSON or malformed."""
    classified = with_computed_columns(
        read_for_parsing(spark, source),
        **{name: classify_json(col(name)) for name in JSON_COLUMNS},
    )

    def summarize_form(column: str, form: str) -> Column:
        matching_id = when(col(column) == form, col("id"))
        return struct(
            lit(column).alias("coluna"),
            lit(form).alias("forma"),
            count(matching_id).alias("linhas"),
            F.min(matching_id).alias("menor_id"),
        )

    form_stats = array(
        *[
            summarize_form(column, form)
            for column in JSON_COLUMNS
            for form in JSON_FORMS
        ]
    )
    return (
        classified.agg(form_stats.alias("tallies"))
        .select(inline("tallies"))
        .withColumn("violacao", col("forma").isin(OTHER_JSON, MALFORMED))
    )


def json_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the object keys in the JSON arrays by value type, frequency and year range, after deduplication."""

    def count_keys(column: str) -> Column:
        entries = flatten(
            transform(array_compact(infer_object_field_types(col(column))), map_entries)
        )
        typed_keys = transform(
            entries,
            lambda entry: concat_ws(":", json_type(entry["value"]), entry["key"]),
        )
        return struct(
            lit(column).alias("coluna"), value_counts(typed_keys).alias("tallies")
        )

    # Count keys within each row first, so deduplication shuffles only one small row per commitment.
    key_counts = array(*map(count_keys, JSON_COLUMNS))
    type_and_key = split("value", ":", 2)
    return (
        deduplicate_by_id(read_for_parsing(spark, source), "ano", arrays=key_counts)
        .select("ano", inline("arrays"))
        .select("ano", "coluna", inline("tallies"))
        .groupBy(
            "coluna", type_and_key[1].alias("chave"), type_and_key[0].alias("tipo")
        )
        .agg(
            F.sum("count").alias("ocorrencias"),
            count("*").alias("empenhos"),
            F.min("ano").alias("primeiro_ano"),
            F.max("ano").alias("ultimo_ano"),
        )
    )


def source_summary_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile source row counts and amounts with the monthly summary, by fiscal year and exclusion reason."""
    commitments = read_for_parsing(spark, source)
    # The JSON condition comes last so that rows excluded earlier are never parsed.
    outcome = (
        when(~has_unit(), "sem_unidade")
        .when(~is_posted().eqNullSafe(True), "nao_contabilizado")
        .when(issue_date().isNull(), "sem_data")
        .when(classifier_code(commitments, EXPENSE_NATURE).isNull(), "sem_natureza")
        .otherwise("no_resumo")
    )
    counts_by_outcome = create_map("fate", lit(1), lit("copia"), col("count") - 1)
    return (
        commitments.groupBy("id", "ano", "valor", outcome.alias("fate"))
        .count()
        .select("ano", "valor", explode(counts_by_outcome).alias("destino", "rows"))
        .where(col("rows") > 0)
        .groupBy("ano", "destino")
        .agg(
            F.sum("rows").alias("linhas"),
            money_or_zero(F.sum(col("valor") * col("rows"))).alias("total"),
        )
    )


def _read_key(
    spark: SparkSession, source: Source, table: str, columns: list[str]
) -> Key:
    return Key(table, read_table(spark, source, table), columns)
