"""Column expressions for budget commitments, including typed access to their three JSON array columns.

``classifiers``, ``items`` and ``products`` accept either the raw extract, where they parse only the
requested fields, or a table whose arrays are already typed, where they skip parsing.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, when, zip_with
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from spendmart.functions.dates import parse_date
from spendmart.functions.json_arrays import (
    cast_fields,
    parse_json_array,
    parse_json_array_as_text,
)
from spendmart.functions.numbers import AMOUNT
from spendmart.functions.text import NULL_MARKER, null_if_marker

# The documented values of statusdocumento, tipoalteracao and modalidade.
POSTED, CANCELLED = "CONTABILIZADO", "CANCELADO"
NO_CHANGE, ANNULMENT = "NENHUMA", "ANULACAO"
MODALITIES = ("ORDINARIO", "ESTIMATIVO", "GLOBAL")

# Default maximum a spending unit may purchase without a tender. The legal limit changes over the years.
PROCUREMENT_LIMIT = 50_000

# Classifier types that have a dimension table in the mart.
EXPENSE_NATURE = 33
FUNDING_SOURCE = 28
WORK_PROGRAMME = 67

# JSON keys of a classifier.
CLASSIFIER_TYPE = "codigoTipoClassificador"
CLASSIFIER_TYPE_NAME = "nomeTipoClassificador"
CLASSIFIER_NAME = "nomeClassificador"
CLASSIFIER_SEGMENTS = "valoresClassificador"

# JSON keys of a product's string fields.
PRODUCT_NAME = "nomeProdutoGenerico"
PRODUCT_DESCRIPTION = "descricaoProdutoGenerico"
SUPPLY_UNIT = "unidadeFornecimentoGenerico"


def _struct_type(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING_TYPE = StringType()
_CLASSIFIER_FIELDS = {
    CLASSIFIER_TYPE: IntegerType(),
    CLASSIFIER_TYPE_NAME: _STRING_TYPE,
    CLASSIFIER_NAME: _STRING_TYPE,
}

ELEMENT_SCHEMAS = {
    "classificadores": _struct_type(
        {**_CLASSIFIER_FIELDS, CLASSIFIER_SEGMENTS: ArrayType(_STRING_TYPE)}
    ),
    "itens": _struct_type(
        {
            "valor": AMOUNT,
            "classificadoresStr": _STRING_TYPE,
            "classificadores": ArrayType(_struct_type(_CLASSIFIER_FIELDS)),
        }
    ),
    "produto": _struct_type(
        {
            "id": IntegerType(),
            PRODUCT_NAME: _STRING_TYPE,
            PRODUCT_DESCRIPTION: _STRING_TYPE,
            SUPPLY_UNIT: _STRING_TYPE,
            "quantidade": AMOUNT,
            "precoUnitario": AMOUNT,
            "precoTotal": AMOUNT,
        }
    ),
}
JSON_COLUMNS = tuple(ELEMENT_SCHEMAS)


def is_posted() -> Column:
    """Return whether a commitment or payment has been posted to the ledger."""
    return col("statusdocumento") == POSTED


def is_annulment() -> Column:
    """Return whether the commitment annuls another. The result is never null."""
    return col("tipoalteracao").eqNullSafe(ANNULMENT)


def has_unit() -> Column:
    """Return whether the commitment has a spending unit code."""
    return col("codigoug").isNotNull()


def has_creditor() -> Column:
    """Return a filter predicate for commitments that have a creditor."""
    return col("codigocredor") != NULL_MARKER


def creditor_id() -> Column:
    """Return the creditor's raw tax id, or null if there is no creditor."""
    return null_if_marker("codigocredor")


def issue_date() -> Column:
    """Return the issue date of a commitment or payment, or null if missing or invalid."""
    return parse_date("dataemissao")


def posting_date() -> Column:
    """Return the commitment's posting date, or null if missing or invalid."""
    return parse_date("datacontabilizacao")


def classifiers(
    commitments: DataFrame, *fields: str, types: Sequence[int] = ()
) -> Column:
    """Return the classifier array with ``CLASSIFIER_TYPE`` and ``fields`` (default: all), optionally filtered by ``types``."""
    fields = (CLASSIFIER_TYPE, *fields) if fields else ()
    if not types:
        return _get_elements(commitments, "classificadores", fields)
    if _is_array_column(commitments, "classificadores"):
        return F.filter(
            "classificadores",
            lambda classifier: classifier[CLASSIFIER_TYPE].isin(*types),
        )
    return convert_classifiers(
        elements_as_text("classificadores", *fields), fields, types
    )


def items(commitments: DataFrame, *fields: str) -> Column:
    """Return the item array with ``fields`` (default: all)."""
    return _get_elements(commitments, "itens", fields)


def products(commitments: DataFrame, *fields: str) -> Column:
    """Return the product array with ``fields`` (default: all)."""
    return _get_elements(commitments, "produto", fields)


def classifier_code(commitments: DataFrame, classifier_type: int) -> Column:
    """Return a commitment's code for a classifier type: the maximum name of that type, or null if there is none.

    Aggregating within the array avoids an explode, a group-by on id and a join back.
    """
    if _is_array_column(commitments, "classificadores"):
        # Selecting the two fields enables Parquet nested column pruning; filtering whole structs would not.
        elements = col("classificadores")
        return array_max(
            zip_with(
                elements[CLASSIFIER_TYPE],
                elements[CLASSIFIER_NAME],
                lambda type_id, name: when(type_id == classifier_type, name),
            )
        )
    return array_max(
        classifiers(commitments, CLASSIFIER_NAME, types=[classifier_type])[
            CLASSIFIER_NAME
        ]
    )


def lowest_product_id(commitments: DataFrame) -> Column:
    """Return a commitment's numerically smallest product id, which is the product its fact row references."""
    return array_min(products(commitments, "id")["id"])


def element_type(column: str, *fields: str) -> StructType:
    """Return the element schema of a JSON column, pruned to ``fields`` if any are given."""
    return StructType(
        [
            field
            for field in ELEMENT_SCHEMAS[column]
            if not fields or field.name in fields
        ]
    )


@cache
def elements_as_text(column: str, *fields: str) -> Column:
    """Parse a raw JSON column, leaving numeric fields as strings. The expression is built once and reused."""
    return parse_json_array_as_text(col(column), element_type(column, *fields))


def convert_classifiers(
    raw_classifiers: Column, fields: Sequence[str], types: Sequence[int]
) -> Column:
    """Filter the result of ``elements_as_text`` to the given classifier types and cast its fields."""
    # Prefilter with a cheap, lenient cast, then drop the candidates that fail the strict conversion.
    candidates = F.filter(
        raw_classifiers,
        lambda classifier: classifier[CLASSIFIER_TYPE].try_cast("int").isin(*types),
    )
    typed = cast_fields(candidates, element_type("classificadores", *fields))
    return F.filter(typed, lambda classifier: classifier[CLASSIFIER_TYPE].isNotNull())


def _is_array_column(commitments: DataFrame, column: str) -> bool:
    return isinstance(commitments.schema[column].dataType, ArrayType)


def _get_elements(commitments: DataFrame, column: str, fields: Sequence[str]) -> Column:
    return (
        col(column)
        if _is_array_column(commitments, column)
        else _parse_elements(column, *fields)
    )


@cache
def _parse_elements(column: str, *fields: str) -> Column:
    return parse_json_array(col(column), element_type(column, *fields))
