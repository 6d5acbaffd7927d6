"""Tests for table store releases, scratch tables and catalog sources."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, upper
from pyspark.sql.types import IntegerType

from spendmart.operators.parallel import run_in_parallel
from spendmart.plans.retail import product_catalog
from spendmart.sources.definitions import Field, Table
from spendmart.sources.files import Folder
from spendmart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_location,
    scratch_scope,
)
from spendmart.sources.store import InputChangedError, TableStore, WriteConflictError
from spendmart.sources.tables import catalog_source, named_source
from tests.building import make_df
from tests.comparing import to_tuples

NOTES_TABLE = Table(
    "notes",
    "Notes",
    (Field("text"), Field("kind", default="plain"), Field("year", IntegerType())),
)
PARTITIONED_NOTES_TABLE = Table(
    "yearly", "Notes by year", NOTES_TABLE.fields, partition_by="year"
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "my store")


def notes(spark, *rows):
    return make_df(spark, list(rows), "text string, year bigint")


def texts(df):
    return sorted(row.text for row in df.collect())


def test_conform_fills_missing_columns_with_defaults_and_casts_to_schema(spark):
    conformed_df = NOTES_TABLE.conform(notes(spark, ("a", 2020)))
    assert conformed_df.dtypes == [
        ("text", "string"),
        ("kind", "string"),
        ("year", "int"),
    ]
    assert to_tuples(conformed_df) == [("a", "plain", 2020)]


def test_publish_is_atomic_and_existing_readers_keep_their_snapshot(spark, store):
    draft = store.draft()
    draft.append(NOTES_TABLE, notes(spark, ("a", 2020)))
    draft.append(PARTITIONED_NOTES_TABLE, notes(spark, ("b", None)))
    assert (
        texts(store.read(NOTES_TABLE))
        == texts(store.read(PARTITIONED_NOTES_TABLE))
        == []
    )
    draft.publish()

    snapshot_df = store.read(NOTES_TABLE)
    draft = store.draft()
    draft.replace(
        NOTES_TABLE, draft.read(NOTES_TABLE).withColumn("text", upper("text"))
    )
    draft.publish()
    assert (texts(snapshot_df), texts(store.read(NOTES_TABLE))) == (["a"], ["A"])
    assert to_tuples(store.read(PARTITIONED_NOTES_TABLE)) == [("b", "plain", None)]


def test_concurrent_writes_to_same_table_conflict(spark, store):
    first, second = store.draft(), store.draft()
    first.append(NOTES_TABLE, notes(spark, ("first", 1)))
    second.append(NOTES_TABLE, notes(spark, ("second", 1)))
    first.publish()
    with pytest.raises(WriteConflictError):
        second.publish()
    assert texts(store.read(NOTES_TABLE)) == ["first"]
    assert len(store.unused_folders()) == 1


def test_concurrent_writes_to_different_tables_succeed(spark, store):
    first, second = store.draft(), store.draft()
    first.append(NOTES_TABLE, notes(spark, ("first", 1)))
    second.append(PARTITIONED_NOTES_TABLE, notes(spark, ("second", 1)))
    first.publish()
    second.publish()
    assert (
        texts(store.read(NOTES_TABLE)),
        texts(store.read(PARTITIONED_NOTES_TABLE)),
    ) == (["first"], ["second"])


def test_abandoned_job_restarts_without_previous_writes(spark, store):
    draft = store.draft("delivery-7")
    draft.append(NOTES_TABLE, notes(spark, ("wrong", 1)))
    draft.abandon()
    assert texts(
        store.draft("delivery-7").append(NOTES_TABLE, notes(spark, ("corrected", 1)))
    ) == ["corrected"]


def test_resumed_job_skips_completed_writes_and_retries_failed_ones(spark, store):
    failing_df = spark.range(1).select(
        raise_error("lost executor").cast("string").alias("text")
    )
    draft = store.draft("delivery-7")
    draft.stage("input", notes(spark, ("staged", 1)))
    draft.append(NOTES_TABLE, notes(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        draft.append(PARTITIONED_NOTES_TABLE, failing_df)

    draft = TableStore(spark, store.folder.location).draft("delivery-7")
    assert texts(draft.stage("input", failing_df)) == ["staged"]
    draft.append(NOTES_TABLE, failing_df)
    draft.append(PARTITIONED_NOTES_TABLE, notes(spark, ("b", 1)))
    draft.publish()
    assert (
        texts(store.read(NOTES_TABLE)),
        texts(store.read(PARTITIONED_NOTES_TABLE)),
    ) == (["a"], ["b"])


def test_rejects_path_traversal_in_job_name(store):
    with pytest.raises(ValueError, match="job name"):
        store.draft("../elsewhere")


def test_replace_partitions_preserves_files_in_other_partitions(spark, store):
    draft = store.draft()
    draft.append(PARTITIONED_NOTES_TABLE, notes(spark, ("a", 2020), ("b", 2021)))
    unchanged_files = [
        file
        for file in draft.read(PARTITIONED_NOTES_TABLE).inputFiles()
        if "year=2020" in file
    ]
    draft.replace_partitions(
        PARTITIONED_NOTES_TABLE, notes(spark, ("c", 2021), ("d", 2022))
    )
    assert texts(draft.read(PARTITIONED_NOTES_TABLE)) == ["a", "c", "d"]
    assert unchanged_files and set(unchanged_files) < set(
        draft.read(PARTITIONED_NOTES_TABLE).inputFiles()
    )


def test_folder_deletes_only_its_own_temporary_paths(spark, tmp_path):
    (tmp_path / "work-of-others").mkdir()
    folder = Folder(spark, tmp_path)
    temp_name = folder.temporary_name("step/work-")
    folder.make_folder(temp_name)
    folder.discard_temporary(
        ["work-of-others", f"{temp_name}/../../work-of-others", ""]
    )
    folder.discard_temporary()
    assert [path.name for path in Path(tmp_path).iterdir()] == ["work-of-others"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_catalog_source_resolves_tables_from_first_matching_namespace(spark):
    tables = {
        "shop.produto": [(1, "Sal", 1)],
        "common.produto": [(2, "Mel", 1)],
        "common.categoria": [(1, "Cozinha")],
    }
    for name, rows in tables.items():
        namespace, table = name.split(".")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        make_df(spark, rows, table).write.saveAsTable(name)
    assert to_tuples(
        product_catalog(spark, catalog_source(spark, "shop", "common"))
    ) == [("Sal", "Cozinha", None, None)]


def test_named_source_accepts_view_with_extra_columns_but_enforces_declared_schema(
    spark,
):
    spark.sql("SELECT 1 AS extra, 'AA' AS SIGLA, 7L AS id").createOrReplaceTempView(
        "states"
    )
    assert to_tuples(named_source(spark, {"estado": "states"})["estado"]) == [
        (7, "AA", 1)
    ]
    spark.sql("SELECT '7' AS id").createOrReplaceTempView("states")
    with pytest.raises(ValueError, match="id is string, not bigint; sigla is missing"):
        named_source(spark, {"estado": "states"})


def test_resuming_job_with_changed_input_raises(store):
    for _ in range(2):
        store.draft("night").expect_input(lambda: "two files")
    with pytest.raises(InputChangedError):
        store.draft("night").expect_input(lambda: "three files")


def test_replace_files_preserves_other_files_and_lists_replaced_ones_as_unused(
    spark, store
):
    draft = store.draft()
    draft.append(
        PARTITIONED_NOTES_TABLE,
        notes(spark, ("a", 2020), ("b", 2021), ("c", None)).coalesce(1),
    )
    (file,) = draft.files_holding(
        PARTITIONED_NOTES_TABLE, lambda df: df.where("text = 'b'")
    )
    draft.replace_files(PARTITIONED_NOTES_TABLE, [file], notes(spark, ("B", 2021)))
    draft.publish()
    assert sorted(to_tuples(store.read(PARTITIONED_NOTES_TABLE).drop("kind"))) == [
        ("B", 2021),
        ("a", 2020),
        ("c", None),
    ]
    assert store.unused_folders() == [store.folder.path(f"yearly/{file}")]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        (inner_files,) = run_in_parallel(
            spark, [lambda: materialize(spark.range(3), "inner").inputFiles()]
        )
    assert (
        outer_df.count() == 3
        and not Path(inner_files[0].removeprefix("file://")).exists()
    )


@pytest.mark.parametrize(
    ("master", "default"),
    [("local[2]", None), ("yarn", "/tmp"), ("local-cluster", "/tmp")],
)
def test_scratch_location_requires_shared_storage(monkeypatch, master, default):
    monkeypatch.setattr("spendmart.sources.scratch._local_default", default)
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_location(session, "anything")
