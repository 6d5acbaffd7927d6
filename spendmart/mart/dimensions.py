"""Extract and upsert candidate rows for the six dimensions with surrogate keys.

A batch yields one candidate row (an *offer*) per natural key. Source rows that share a key are deduplicated by
taking the maximum under a fixed ordering, so the result does not depend on row order or duplicate rows.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, inline, isnotnull, lit, struct

from spendmart.functions.columns import decode, alias_columns
from spendmart.functions.commitments import (
    EXPENSE_NATURE,
    FUNDING_SOURCE,
    CLASSIFIER_NAME,
    PRODUCT_NAME,
    CLASSIFIER_SEGMENTS,
    SUPPLY_UNIT,
    WORK_PROGRAMME,
    classifier_code,
    classifiers,
    creditor_id,
    has_creditor,
    issue_date,
    lowest_product_id,
    products,
)
from spendmart.functions.text import null_if_empty, person_kind
from spendmart.mart import tables
from spendmart.mart.merging import upsert_rows
from spendmart.operators.rows import max_row_per_key
from spendmart.operators.sizing import estimate_size_bytes
from spendmart.sources.definitions import Table
from spendmart.sources.store import Draft
from spendmart.sources.tables import Source, read_for_parsing, read_table

# Target columns for each classifier's code segments, in segment order.
NATURE_LEVELS = ("categoria", "grupo", "modalidade_aplicacao", "elemento")
SOURCE_LEVELS = ("tipo_fonte", "subtipo_fonte")
PROGRAMME_LEVELS = (
    "esfera",
    "orgao",
    "unidade_orcamentaria",
    "funcao",
    "subfuncao",
    "programa",
    "acao",
)

# Budget labels for expense categories, expense groups and funding-source types.
CATEGORY_LABELS = {
    "3": "Despesas Correntes",
    "4": "Despesas de Capital",
    "9": "Reserva de Contingência",
}
GROUP_LABELS = {
    "1": "Pessoal e Encargos Sociais",
    "2": "Juros e Encargos da Dívida",
    "3": "Outras Despesas Correntes",
    "4": "Investimentos",
    "5": "Inversões Financeiras",
    "6": "Amortização da Dívida",
}
SOURCE_LABELS = {
    "1": "Recursos Ordinários",
    "2": "Recursos Vinculados",
    "3": "Recursos Próprios Estaduais",
    "5": "Recursos Próprios",
    "6": "Recursos Vinculados Estaduais",
    "7": "Transferências Federais",
    "8": "Operações de Crédito",
}
OTHER_SOURCE_LABEL = "Outros Recursos"

# Maps registry columns to unit dimension columns.
REGISTRY_COLUMNS = {
    "codigo": "codigo_ug",
    "titulo": "nome_ug",
    "sigla": "sigla_ug",
    "tipoug": "tipo_ug",
    "nomepoder": "poder",
    "nomemunicipio": "municipio",
}


@dataclass(frozen=True)
class Batch:
    """Source rows that are loaded together. Without a registry, unit names come from the commitments."""

    commitments: DataFrame
    registry: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> "Batch":
        """Read the commitments and the unit registry from a source."""
        return cls(
            read_for_parsing(spark, source),
            read_table(spark, source, "unidade_gestora"),
        )

    def where(self, condition: Column) -> "Batch":
        """Filter both tables by the condition."""
        registry = None if self.registry is None else self.registry.where(condition)
        return Batch(self.commitments.where(condition), registry)

    def fingerprint(self) -> str:
        """Return a hash of the names and total size of the batch's input files."""
        dfs = [df for df in (self.commitments, self.registry) if df is not None]
        manifest = [(sorted(df.inputFiles()), estimate_size_bytes(df)) for df in dfs]
        return hashlib.sha256(repr(manifest).encode()).hexdigest()


@dataclass(frozen=True)
class Dimension:
    """Load configuration for a dimension. With no columns to update, the dimension is insert-only."""

    table: Table
    offers: Callable[[Batch], DataFrame]
    key_of_commitment: Callable[[DataFrame], Column]
    overwrite: tuple[str, ...] = ()
    keep_if_null: tuple[str, ...] = ()

    @property
    def surrogate_key(self) -> str:
        """The key column referenced by fact tables."""
        return self.table.columns[0]

    @property
    def natural_key(self) -> str:
        """The column that identifies a row in the source."""
        return self.table.columns[1]


def unit_offers(batch: Batch) -> DataFrame:
    """Return each unit's latest registry row in full, falling back to the name on its latest commitment."""
    key, *attributes = REGISTRY_COLUMNS.values()
    null_defaults = dict.fromkeys(attributes, lit(None).cast("string"))
    commitment_columns = {
        key: col("codigoug"),
        "nome_ug": col("nomeug"),
        "registered": lit(False),
    }
    # Deduplicate first: ranking requires a sort, and the commitments contain only a few distinct names.
    candidates = (
        batch.commitments.select("ano", "codigoug", "nomeug")
        .distinct()
        .select("ano", *alias_columns(null_defaults | commitment_columns))
    )
    if batch.registry is not None:
        registry_df = batch.registry.withColumnsRenamed(REGISTRY_COLUMNS).withColumn(
            "registered", lit(True)
        )
        candidates = candidates.unionByName(registry_df.select(*candidates.columns))
    latest_df = max_row_per_key(
        candidates.where(isnotnull(key)), key, ["registered", "ano", *attributes]
    )
    return latest_df.select(key, *attributes)


def creditor_offers(batch: Batch) -> DataFrame:
    """Return one row per raw tax id, with its person type and the name and date from its latest commitment."""
    names_df = batch.commitments.where(has_creditor()).select(
        col("codigocredor").alias("documento"),
        issue_date().alias("ultima_emissao"),
        col("nomecredor").alias("nome_credor"),
    )
    return latest_creditor_names(names_df)


def latest_creditor_names(names_df: DataFrame) -> DataFrame:
    """Keep the latest ``(documento, ultima_emissao, nome_credor)`` row per creditor and add ``tipo_pessoa``."""
    latest_df = max_row_per_key(
        names_df, "documento", ["ultima_emissao", "nome_credor"]
    )
    return latest_df.withColumn("tipo_pessoa", person_kind("documento"))


def nature_offers(batch: Batch) -> DataFrame:
    """Return one row per expense nature, with its four hierarchy levels and labels for the first two."""
    return _classifier_candidates(
        batch, EXPENSE_NATURE, "codigo_natureza", NATURE_LEVELS
    ).withColumns(
        {
            "descricao_categoria": decode("categoria", CATEGORY_LABELS),
            "descricao_grupo": decode("grupo", GROUP_LABELS),
        }
    )


def funding_source_offers(batch: Batch) -> DataFrame:
    """Return one row per funding source, with its two hierarchy levels and its type label."""
    sources_df = _classifier_candidates(
        batch, FUNDING_SOURCE, "codigo_fonte", SOURCE_LEVELS
    )
    return sources_df.withColumn(
        "descricao_fonte", decode("tipo_fonte", SOURCE_LABELS, OTHER_SOURCE_LABEL)
    )


def programme_offers(batch: Batch) -> DataFrame:
    """Return one row per work programme, with its seven hierarchy levels."""
    return _classifier_candidates(
        batch, WORK_PROGRAMME, "codigo_programa", PROGRAMME_LEVELS
    )


def product_offers(batch: Batch) -> DataFrame:
    """Return the name and supply unit from each product id's latest commitment, ignoring items with a null name."""
    product_array = products(batch.commitments, "id", PRODUCT_NAME, SUPPLY_UNIT)
    items_df = batch.commitments.select(
        issue_date().alias("issued"), inline(product_array)
    ).select(
        col("id").alias("id_produto_origem"),
        "issued",
        col(PRODUCT_NAME).alias("nome_produto"),
        null_if_empty(SUPPLY_UNIT).alias("unidade_fornecimento"),
    )
    valid_df = items_df.dropna(subset=["id_produto_origem", "nome_produto"])
    latest_df = max_row_per_key(
        valid_df,
        "id_produto_origem",
        ["issued", "nome_produto", "unidade_fornecimento"],
    )
    return latest_df.drop("issued")


def distinct_classifiers(commitments: DataFrame) -> DataFrame:
    """Reduce parsed commitments to one row per distinct classifier, yielding the same classifier candidates."""
    classifiers_df = commitments.select(inline("classificadores")).distinct()
    return classifiers_df.select(
        array(struct(*classifiers_df.columns)).alias("classificadores")
    )


def _classifier_candidates(
    batch: Batch, classifier_type: int, key: str, levels: Sequence[str]
) -> DataFrame:
    """Return one row per classifier name of the given type, with its highest-sorting segments as ``levels`` columns."""
    classifiers_df = batch.commitments.select(
        inline(
            classifiers(
                batch.commitments,
                CLASSIFIER_NAME,
                CLASSIFIER_SEGMENTS,
                types=[classifier_type],
            )
        )
    )
    segments = [
        get(CLASSIFIER_SEGMENTS, position).alias(level)
        for position, level in enumerate(levels)
    ]
    return max_row_per_key(
        classifiers_df.where(isnotnull(CLASSIFIER_NAME)).select(
            col(CLASSIFIER_NAME).alias(key), *segments
        ),
        key,
        levels,
    )


UNIT_DIMENSION = Dimension(
    tables.UNITS,
    unit_offers,
    lambda _: col("codigoug"),
    overwrite=("nome_ug",),
    keep_if_null=("sigla_ug", "tipo_ug", "poder", "municipio"),
)
CREDITOR_DIMENSION = Dimension(
    tables.CREDITORS,
    creditor_offers,
    lambda _: creditor_id(),
    overwrite=("nome_credor",),
)
NATURE_DIMENSION = Dimension(
    tables.NATURES,
    nature_offers,
    partial(classifier_code, classifier_type=EXPENSE_NATURE),
)
FUNDING_DIMENSION = Dimension(
    tables.FUNDING_SOURCES,
    funding_source_offers,
    partial(classifier_code, classifier_type=FUNDING_SOURCE),
)
PROGRAMME_DIMENSION = Dimension(
    tables.PROGRAMMES,
    programme_offers,
    partial(classifier_code, classifier_type=WORK_PROGRAMME),
)
PRODUCT_DIMENSION = Dimension(
    tables.PRODUCTS,
    product_offers,
    lowest_product_id,
    overwrite=("nome_produto", "unidade_fornecimento"),
)

DIMENSIONS = (
    UNIT_DIMENSION,
    CREDITOR_DIMENSION,
    NATURE_DIMENSION,
    FUNDING_DIMENSION,
    PROGRAMME_DIMENSION,
    PRODUCT_DIMENSION,
)

# Maps each classifier type to its dimension and hierarchy level columns.
HIERARCHIES = {
    EXPENSE_NATURE: (NATURE_DIMENSION, NATURE_LEVELS),
    FUNDING_SOURCE: (FUNDING_DIMENSION, SOURCE_LEVELS),
    WORK_PROGRAMME: (PROGRAMME_DIMENSION, PROGRAMME_LEVELS),
}


def merge_dimension(
    draft: Draft, dimension: Dimension, candidates: DataFrame
) -> DataFrame:
    """Upsert candidates into a dimension and return the rows written. Rows are never deleted and keys never change."""
    update_columns = dimension.overwrite, dimension.keep_if_null
    return upsert_rows(
        draft,
        dimension.table,
        dimension.natural_key,
        candidates,
        *update_columns,
        dimension.surrogate_key
    )
