"""Build, write and query the commitment fact table: surrogate key lookups, clustering and dimension joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from spendmart.functions.columns import alias_columns
from spendmart.functions.commitments import has_unit, issue_date, posting_date
from spendmart.functions.dates import date_key
from spendmart.mart.dimensions import Dimension
from spendmart.mart.tables import FACT
from spendmart.operators.joins import apply_lookups
from spendmart.operators.merge import (
    next_surrogate_key,
    filter_new_rows,
    filter_to_id_range,
)
from spendmart.operators.rows import deduplicate_by_key, with_computed_columns
from spendmart.operators.sizing import fits_broadcast, is_known_empty
from spendmart.sources.definitions import Table
from spendmart.sources.store import Draft, Release

SOURCE_ID = "id_empenho_origem"

# Files are sorted by these columns, so filters on them can skip most row groups using Parquet statistics.
CLUSTERING_COLUMNS = ("ano_exercicio", "status_documento", "sk_ug", "sk_tempo_emissao")


def build_natural_key_facts(
    commitments: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Build a fact row, with the natural keys of ``dimensions``, for each source row that has a unit."""
    natural_keys = _natural_keys(commitments, dimensions)
    return with_computed_columns(commitments.where(has_unit()), **natural_keys).select(
        col("id").alias(SOURCE_ID),
        date_key(issue_date()).alias("sk_tempo_emissao"),
        date_key(posting_date()).alias("sk_tempo_contabilizacao"),
        *natural_keys,
        col("codigo").alias("codigo_empenho"),
        "modalidade",
        col("statusdocumento").alias("status_documento"),
        col("tipoalteracao").alias("tipo_alteracao"),
        col("codparcela").alias("cod_parcela"),
        col("valor").alias("valor_empenhado"),
        col("ano").try_cast("smallint").alias("ano_exercicio"),
    )


def append_facts(
    draft: Draft, commitments: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Append one fact per commitment that has a unit and isn't stored yet, and return the appended rows.

    Most rows of a full extract are already stored, so the ids are compared first. If the new ids are small enough
    to broadcast, only their rows are transformed and shuffled.
    """
    existing = filter_to_id_range(draft.read(FACT), SOURCE_ID, commitments.select("id"))
    if not is_known_empty(existing):
        incoming_ids = (
            commitments.where(has_unit()).select(col("id").alias(SOURCE_ID)).distinct()
        )
        new_ids = draft.stage(
            "new-ids", filter_new_rows(incoming_ids, existing, [SOURCE_ID])
        )
        if fits_broadcast(new_ids):
            # Use a null-safe join so that rows with a null id reach validation and fail it.
            new_rows = commitments.join(
                broadcast(new_ids), col("id").eqNullSafe(col(SOURCE_ID)), "left_semi"
            )
            return append_with_surrogate_keys(
                draft, build_keyed_facts(draft, new_rows, dimensions)
            )
    return append_with_surrogate_keys(
        draft, build_keyed_facts(draft, commitments, dimensions, leave_out=existing)
    )


def build_keyed_facts(
    draft: Draft,
    commitments: DataFrame,
    dimensions: Sequence[Dimension],
    leave_out: DataFrame | None = None,
) -> DataFrame:
    """Build one fact per commitment that has a unit, with foreign keys to ``dimensions`` but no primary key yet.

    If a lookup needs a shuffle, the result is staged so that range partitioning doesn't recompute the join.
    """
    small_lookups, large_lookups = [], []
    for dimension in dimensions:
        key_map = draft.read(dimension.table).select(
            dimension.natural_key, dimension.surrogate_key
        )
        (small_lookups if fits_broadcast(key_map) else large_lookups).append(
            (key_map, dimension.natural_key, "left")
        )
    # Join the small dimensions first, so that later shuffles carry their surrogate keys instead of their natural keys.
    facts = apply_lookups(
        build_natural_key_facts(commitments, dimensions), small_lookups
    ).drop(*[key for _, key, _ in small_lookups])
    # Deduplicating by id also produces the partitioning that the anti-join against the existing ids needs.
    facts = deduplicate_by_key(facts, SOURCE_ID)
    facts = (
        facts if leave_out is None else filter_new_rows(facts, leave_out, [SOURCE_ID])
    )
    if not large_lookups:
        return FACT.conform(facts)
    # A plain projection allows column pruning, so only the join keys being measured are read and computed.
    join_keys = commitments.where(has_unit()).select(
        alias_columns(_natural_keys(commitments, dimensions))
    )
    return draft.stage(
        FACT.name,
        FACT.conform(apply_lookups(facts, large_lookups, keys_like=join_keys)),
    )


def append_with_surrogate_keys(draft: Draft, facts: DataFrame) -> DataFrame:
    """Assign previously unused surrogate keys to new facts, append them and return the written rows."""
    first_key = greatest(
        next_surrogate_key(_read_last_written_facts(draft), "sk_empenho"),
        lit(draft.retired_key(FACT) + 1),
    )
    # Keys are unique because each task has its own id range and only one attempt per task is committed.
    return draft.append(
        FACT,
        clustered(facts).withColumn(
            "sk_empenho", first_key + monotonically_increasing_id()
        ),
    )


def save_key_high_water_mark(draft: Draft) -> None:
    """Record the highest surrogate key so far. Call this before a rewrite, which may move or delete that key's row."""
    max_key = (
        _read_last_written_facts(draft).agg(zeroifnull(F.max("sk_empenho"))).first()[0]
    )
    draft.retire_keys(FACT, max(max_key, draft.retired_key(FACT)))


def clustered(facts: DataFrame, num_files: int | None = None) -> DataFrame:
    """Range-partition and sort the facts by the clustering columns, into ``num_files`` partitions if given."""
    # The source id is the last sort key, so that a skewed unit and day can still be split across tasks.
    sort_columns = [*CLUSTERING_COLUMNS, SOURCE_ID]
    partitioned = (
        facts.repartitionByRange(num_files, *sort_columns)
        if num_files
        else facts.repartitionByRange(*sort_columns)
    )
    return partitioned.sortWithinPartitions(*sort_columns)


def join_dimension_attributes(
    release: Release,
    attributes: Mapping[str, Sequence[str] | Mapping[str, str]],
    fact_table: Table = FACT,
    where: Column | None = None,
) -> DataFrame:
    """Left-join dimension attributes onto the stored facts. Attributes are null where no dimension row matches.

    ``attributes`` maps each foreign key column to a list of dimension columns, or to a column-to-alias mapping.
    ``where`` filters the facts before the joins.
    """

    def read_dimension(
        key: str, columns: Sequence[str] | Mapping[str, str]
    ) -> DataFrame:
        table = fact_table.field(key).references
        aliases = (
            columns
            if isinstance(columns, Mapping)
            else {column: column for column in columns}
        )
        return (
            release.read(table)
            .select(table.columns[0], *aliases)
            .toDF(key, *aliases.values())
        )

    lookups = [
        (read_dimension(key, columns), key, "left")
        for key, columns in attributes.items()
    ]
    return apply_lookups(
        (
            release.read(fact_table)
            if where is None
            else release.read(fact_table).where(where)
        ),
        lookups,
    )


def facts_with_natural_keys(
    release: Release, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the stored facts joined with the natural keys of ``dimensions``."""
    return join_dimension_attributes(
        release,
        {dimension.surrogate_key: [dimension.natural_key] for dimension in dimensions},
    )


def facts_of(
    release: Release,
    dimension: Dimension,
    natural_key: str | int,
    attributes: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the facts that reference one dimension row, with ``attributes`` as in ``join_dimension_attributes``.

    The surrogate key is looked up first and pushed down to the Parquet reader as a literal, so dictionaries and
    Bloom filters can prune row groups. An unknown key returns no rows without scanning the fact table.
    """
    row = (
        release.read(dimension.table)
        .where(col(dimension.natural_key) == natural_key)
        .first()
    )
    key = dimension.surrogate_key
    return join_dimension_attributes(
        release, attributes, where=col(key) == row[key] if row else lit(False)
    )


def _natural_keys(
    commitments: DataFrame, dimensions: Sequence[Dimension]
) -> dict[str, Column]:
    return {
        dimension.natural_key: dimension.key_of_commitment(commitments)
        for dimension in dimensions
    }


def _read_last_written_facts(release: Release) -> DataFrame:
    """Read the latest non-empty write. Keys only increase, so the highest is in it or is the saved high-water mark."""
    writes = (
        release.store.open(FACT, folder) for folder in reversed(release.folders(FACT))
    )
    return next(
        (facts for facts in writes if facts.inputFiles()), release.store.open(FACT)
    )
