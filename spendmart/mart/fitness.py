"""Row-level data quality rules for source rows, and their rejection reason codes.

=============== ==========================================================================
``json``        the classifiers or products are neither null nor a well-formed JSON array
``inteiro``     a classifier type or product id is neither null nor a 32-bit integer
``data``        a date is present but is not a valid date
``calendario``  the posting date is outside the calendar
``obrigatorio`` a required value is null
``largura``     a value is too long for its mart column, or the year doesn't fit 16 bits
=============== ==========================================================================
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
    year,
    zip_with,
)

from spendmart.functions.columns import any_of, true_condition_names, evaluate_once
from spendmart.functions.commitments import (
    JSON_COLUMNS,
    CLASSIFIER_NAME,
    PRODUCT_NAME,
    CLASSIFIER_SEGMENTS,
    SUPPLY_UNIT,
    CLASSIFIER_TYPE,
    convert_classifiers,
    element_type,
    elements_as_text,
    has_creditor,
    has_unit,
    issue_date,
    posting_date,
)
from spendmart.functions.json_arrays import cast_fields
from spendmart.functions.numbers import parse_integer
from spendmart.functions.plain_json import parse_plain_json_array
from spendmart.functions.text import null_if_marker
from spendmart.mart.dimensions import HIERARCHIES, REGISTRY_COLUMNS, Dimension
from spendmart.mart.tables import CREDITORS, FACT, PRODUCTS, UNITS
from spendmart.operators.rows import with_computed_columns

# Maximum length that the mart accepts for each non-JSON text column of a commitment.
COMMITMENT_WIDTHS = {
    "codigo": FACT.field("codigo_empenho").width,
    "codigoug": UNITS.field("codigo_ug").width,
    "nomeug": UNITS.field("nome_ug").width,
    "codigocredor": CREDITORS.field("documento").width,
    "nomecredor": CREDITORS.field("nome_credor").width,
    "modalidade": FACT.field("modalidade").width,
    "statusdocumento": FACT.field("status_documento").width,
    "tipoalteracao": FACT.field("tipo_alteracao").width,
    "codparcela": FACT.field("cod_parcela").width,
}

# The JSON keys that the mart uses.
CLASSIFIER_FIELDS = (CLASSIFIER_TYPE, CLASSIFIER_NAME, CLASSIFIER_SEGMENTS)
PRODUCT_FIELDS = ("id", PRODUCT_NAME, SUPPLY_UNIT)


def has_invalid_issue_date() -> Column:
    """Whether the issue date is present but invalid. The string ``NULL`` counts as invalid."""
    return isnotnull("dataemissao") & issue_date().isNull()


def has_invalid_posting_date() -> Column:
    """Whether the posting date is present but invalid. The string ``NULL`` is allowed and means not yet posted."""
    return null_if_marker("datacontabilizacao").isNotNull() & posting_date().isNull()


def year_overflows() -> Column:
    """Whether the fiscal year overflows a 16-bit integer."""
    return ~col("ano").between(-(2**15), 2**15 - 1)


def is_rejected() -> Column:
    """Whether a screened row has at least one rejection reason."""
    return size("motivos") > 0


def screen_commitments(
    commitments: DataFrame, calendar_span: DataFrame | None
) -> DataFrame:
    """Parse raw commitments once, for both loading and validation, and flag the invalid rows.

    ``classificadores`` and ``produto`` become typed arrays with only the data the mart uses, ``motivos``
    lists the row's rejection reasons, and ``delivered`` keeps the three raw JSON strings of rejected rows.
    If ``calendar_span`` is None, any valid posting date is accepted.
    """
    parsed = with_computed_columns(
        commitments,
        **_parse_json_arrays(),
        outside_calendar=(
            lit(False)
            if calendar_span is None
            else _is_posted_outside_calendar(calendar_span)
        ),
    )
    # As separate columns the rules use code generation; inside the reasons array they would be interpreted.
    rules = _commitment_rejection_rules()
    flagged = parsed.withColumns(
        {f"_{reason}": condition for reason, condition in rules.items()}
    )
    screened = with_computed_columns(
        flagged,
        motivos=true_condition_names({reason: col(f"_{reason}") for reason in rules}),
    )
    return screened.select(
        *[name for name in commitments.columns if name not in JSON_COLUMNS],
        col("tags.elements").alias("classificadores"),
        col("products.elements").alias("produto"),
        "motivos",
        when(is_rejected(), struct(*JSON_COLUMNS)).alias("delivered"),
    )


def rejected_commitments(screened: DataFrame) -> DataFrame:
    """Return the rejected commitments, deduplicated by id, with their raw JSON and their ``motivos``."""
    raw_json = {name: col("delivered")[name] for name in JSON_COLUMNS}
    return (
        screened.where(is_rejected())
        .withColumns(raw_json)
        .drop("delivered")
        .dropDuplicates(["id"])
    )


def screen_registry(registry: DataFrame) -> DataFrame:
    """Add a ``motivos`` column with each registry row's rejection reasons."""
    widths = {
        source: UNITS.field(name).width for source, name in REGISTRY_COLUMNS.items()
    }
    rules = {
        "obrigatorio": isnotnull("codigo") & isnull("titulo"),
        "largura": any_of(length(column) > width for column, width in widths.items()),
    }
    return registry.withColumn("motivos", true_condition_names(rules))


def _parse_json_arrays() -> dict[str, Column]:
    """Return the ``tags`` and ``products`` structs, each with its typed ``elements`` and a ``bad_integer`` flag."""
    tag = element_type("classificadores", *CLASSIFIER_FIELDS)
    product = element_type("produto", *PRODUCT_FIELDS)
    fast_path = {
        "tags": parse_plain_json_array(
            col("classificadores"), tag, only={CLASSIFIER_TYPE: tuple(HIERARCHIES)}
        ),
        "products": parse_plain_json_array(col("produto"), product),
    }
    return {
        name: when(
            elements.isNotNull(), _parse_result_struct(elements, lit(False))
        ).otherwise(_general_readings()[name])
        for name, elements in fast_path.items()
    }


@cache
def _general_readings() -> dict[str, Column]:
    """Return the fallback expressions for ``_parse_json_arrays``, which handle arbitrary input strings."""

    def is_invalid_integer(text: Column) -> Column:
        return text.isNotNull() & parse_integer(text).isNull()

    def parse(
        raw_elements: Column, int_field: str, convert: Callable[[Column], Column]
    ) -> Column:
        return evaluate_once(
            raw_elements,
            lambda arr: _parse_result_struct(
                convert(arr), exists(arr[int_field], is_invalid_integer)
            ),
        )

    tags = elements_as_text("classificadores", *CLASSIFIER_FIELDS)
    products = elements_as_text("produto", *PRODUCT_FIELDS)
    return {
        "tags": parse(
            tags,
            CLASSIFIER_TYPE,
            lambda arr: convert_classifiers(arr, CLASSIFIER_FIELDS, tuple(HIERARCHIES)),
        ),
        "products": parse(
            products,
            "id",
            lambda arr: cast_fields(arr, element_type("produto", *PRODUCT_FIELDS)),
        ),
    }


def _parse_result_struct(elements: Column, bad_integer: Column) -> Column:
    return struct(elements.alias("elements"), bad_integer.alias("bad_integer"))


@cache
def _commitment_rejection_rules() -> dict[str, Column]:
    return {
        "json": (isnotnull("classificadores") & isnull("tags.elements"))
        | (isnotnull("produto") & isnull("products.elements")),
        "inteiro": col("tags.bad_integer") | col("products.bad_integer"),
        "data": has_invalid_issue_date() | has_invalid_posting_date(),
        "calendario": col("outside_calendar"),
        "obrigatorio": isnull("codigo")
        | isnull("ano")
        | (has_unit() & isnull("nomeug"))
        | (has_creditor() & isnull("nomecredor")),
        "largura": year_overflows()
        | any_of(length(column) > width for column, width in COMMITMENT_WIDTHS.items())
        | exists("tags.elements", _classifier_too_wide)
        | exists("products.elements", _product_too_wide),
    }


def _is_posted_outside_calendar(calendar_span: DataFrame) -> Column:
    years = calendar_span.select(sequence("first_year", "last_year")).scalar()
    return ~array_contains(coalesce(years, array()), year(posting_date()))


def _classifier_too_wide(tag: Column) -> Column:
    def exceeds_widths(dimension: Dimension, levels: tuple[str, ...]) -> Column:
        widths = lit([dimension.table.field(level).width for level in levels])
        overflows = zip_with(
            tag[CLASSIFIER_SEGMENTS],
            widths,
            lambda segment, width: length(segment) > width,
        )
        return (
            length(tag[CLASSIFIER_NAME])
            > dimension.table.field(dimension.natural_key).width
        ) | array_max(overflows)

    return any_of(
        (tag[CLASSIFIER_TYPE] == code) & exceeds_widths(*hierarchy)
        for code, hierarchy in HIERARCHIES.items()
    )


def _product_too_wide(product: Column) -> Column:
    return (length(product[PRODUCT_NAME]) > PRODUCTS.field("nome_produto").width) | (
        length(product[SUPPLY_UNIT]) > PRODUCTS.field("unidade_fornecimento").width
    )
