"""Copy-on-write upsert into a stored table, rewriting only the affected files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendmart.operators.merge import (
    find_outdated_rows,
    filter_new_rows,
    apply_updates,
    with_surrogate_keys,
)
from spendmart.sources.definitions import Table
from spendmart.sources.store import Draft


def upsert_rows(
    draft: Draft,
    table: Table,
    key: str,
    incoming: DataFrame,
    overwrite: Sequence[str] = (),
    keep_if_null: Sequence[str] = (),
    surrogate_key: str | None = None,
) -> DataFrame:
    """Insert the incoming rows with a new ``key``, apply the rest as updates, and return the written rows.

    Only files in which a value changes are rewritten, so an upsert with no changes writes nothing.
    """
    existing, affected_files = draft.read(table), []
    if draft.folders(table) and (overwrite or keep_if_null):
        incoming = draft.stage(f"{table.name}-offers", incoming)
        affected_files = draft.files_holding(
            table,
            lambda df: find_outdated_rows(df, incoming, key, overwrite, keep_if_null),
        )
    inserted = filter_new_rows(incoming, existing, [key])
    if surrogate_key:
        inserted = with_surrogate_keys(inserted, surrogate_key, key, existing)
    if not affected_files:
        return draft.append(table, inserted)
    updated = apply_updates(
        draft.store.open(table, *affected_files), incoming, key, overwrite, keep_if_null
    )
    return draft.replace_files(
        table, affected_files, updated.unionByName(table.conform(inserted))
    )
