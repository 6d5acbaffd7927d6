"""Test CSV dump ingestion. The malformed dumps are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spendmart.sources.dumps import CSV_OPTIONS, ingest_dump, read_dump, write_dump
from tests.building import make_df
from tests.comparing import assert_same_rows, largest_task_share, to_tuples


@pytest.mark.parametrize("multi_line", [False, True])
def test_arbitrary_text_round_trips_through_dump(spark, tmp_path, multi_line):
    rng = random.Random(9)
    fragments = [
        "",
        '""',
        '\\"',
        "\r\n",
        "n",
        "r",
        "007",
        "NULL",
        *" ,\"\\\n\r\t\0#'ç😀﻿",
    ]
    names = [
        None,
        *fragments,
        "x" * 300_000,
        *["".join(rng.choices(fragments, k=4)) for _ in range(2_000)],
    ]
    rows = [
        (name, i, *[rng.choice(names[:20]) for _ in range(4)], name)
        for i, name in enumerate(names)
    ]
    units_df = make_df(spark, rows, "unidade_gestora")
    dump_path = str(tmp_path / "dump")
    if multi_line:
        units_df.write.options(**CSV_OPTIONS).csv(dump_path)
    else:
        write_dump(units_df, dump_path)
    assert_same_rows(
        to_tuples(
            ingest_dump(spark, dump_path, "unidade_gestora", str(tmp_path), multi_line)
        ),
        rows,
    )


def test_single_file_with_embedded_newlines_is_splittable(spark, tmp_path):
    rows = [(i, f"line\nbreak {i}") for i in range(5_000)]
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    write_dump(make_df(spark, rows, "estado").coalesce(1), str(tmp_path / "dump"))
    dump_df = read_dump(small_split_session, str(tmp_path / "dump"), "estado")
    assert sorted(to_tuples(dump_df)) == rows and largest_task_share(dump_df) < 0.3


def test_compressed_dump_is_small_lossless_and_read_in_parallel(spark, tmp_path):
    rows = [
        (i, 'a "long" text\\n, ç\n' * 20 if i % 3 else None) for i in range(100_000)
    ]
    dump_path = tmp_path / "dump"
    write_dump(
        make_df(spark, rows, "estado").coalesce(1), str(dump_path), compressed=True
    )
    assert (
        sum(file.stat().st_size for file in dump_path.iterdir())
        < sum(len(text or "") for _, text in rows) / 10
    )
    assert largest_task_share(read_dump(spark, str(dump_path), "estado")) < 0.6
    assert (
        sorted(to_tuples(ingest_dump(spark, str(dump_path), "estado", str(tmp_path))))
        == rows
    )


HEADER = "id,numero_nf,data_venda,id_cliente,id_vendedor,id_forma_pagto,valor"


def read_invoice_dump(spark, tmp_path, *lines):
    dump_path = tmp_path / "dump.csv"
    dump_path.write_text("\n".join(lines) + "\n")
    return read_dump(spark, str(dump_path), "nota_fiscal").collect()


def test_values_are_cast_to_schema_types(spark, tmp_path):
    rows = read_invoice_dump(
        spark, tmp_path, HEADER, "1,,2024-02-29,,,,-9999999999999999.99"
    )
    assert rows == [
        (1, None, date(2024, 2, 29), None, None, None, Decimal("-9999999999999999.99"))
    ]


@pytest.mark.parametrize(
    "lines",
    [
        (HEADER.replace("id_cliente,id_vendedor", "id_vendedor,id_cliente"), "1,,,,,,"),
        (HEADER, "1,,,"),
        (HEADER, "1,,,,,,,"),
        (HEADER, "one,,,,,,"),
        (HEADER, "1,,2023-02-30,,,,"),
        (HEADER, '1,,,,,,"1,5"'),
        (HEADER, "1,,,,,,1.005"),
    ],
)
def test_rejects_dump_that_does_not_match_schema(spark, tmp_path, lines):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header|MALFORMED|must be"
    ):
        read_invoice_dump(spark, tmp_path, *lines)
