"""Test WARC round trips and split reads. The pages and file corruption are synthetic."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from spendmart.llm.corpus import PAGES_SCHEMA
from spendmart.llm.warc import build_payload_index, read_warc, write_warc
from tests.building import make_df
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.building import make_random_text, with_conflicting_columns


def make_gzip_member(record_id, block, level=6):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:n:{record_id}>\r\nContent-Length: {len(block)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", level)


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, request, route
):
    if route == "shuffle":
        request.getfixturevalue("as_if_large")
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = make_random_text(random.Random(0), 500_000)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        (9, "u", large_html),
        (9, "u", large_html),
        (9, "v", large_html),
        (10, "u", small_html),
        (11, "u", small_html),
    ]
    responses += [
        (12, None, None),
        (13, "", ""),
        (14, "a b\r\nWARC-Type: é", embedded_header),
        (15, "u", huge_html),
    ]
    responses += [(None, "u", "n" * 1_000)] * 2
    revisits = [(page_id, None, large_html) for page_id in [None, 1, 1, *range(-50, 0)]]
    pages_df = with_conflicting_columns(
        make_df(spark, responses + revisits, PAGES_SCHEMA),
        "payload",
        "digest",
        "original_id",
    )
    output_dir = str(tmp_path / "an archive%20")
    assert sum(
        row.records for row in write_warc(pages_df, output_dir).collect()
    ) == len(responses + revisits)

    def expected_index_rows(rows, *extra_fields):
        payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
        return [
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *extra_fields)
            for page_id, payload in payloads
        ]

    records_df = read_warc(spark, output_dir, split_bytes=100_000)
    expected = expected_index_rows(responses, "response", None) + expected_index_rows(
        revisits, "revisit", 9
    )
    assert_same_rows(to_tuples(build_payload_index(records_df).drop("url")), expected)
    by_id = {row.page_id: row for row in records_df.collect()}
    assert (by_id[14].url, by_id[14].payload) == (
        "a%20b%0D%0AWARC-Type:%20%C3%A9",
        embedded_header.encode(),
    )
    assert (by_id[1].url, by_id[1].payload, by_id[1].payload_digest) == (
        "about:blank",
        b"",
        by_id[9].payload_digest,
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


@pytest.mark.parametrize("split_bytes", [1, 97, 10**9])
def test_each_record_is_read_exactly_once_for_any_split_size(
    spark, tmp_path, split_bytes
):
    members = [
        make_gzip_member(record_id, b"body" * record_id) for record_id in range(12)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    actual = to_tuples(
        read_warc(spark, str(tmp_path), split_bytes).select(
            "record_id", "length", "payload"
        )
    )
    assert_same_rows(
        actual,
        [
            (f"<urn:n:{n}>", len(member), b"body" * n)
            for n, member in enumerate(members)
        ],
    )


def test_magic_bytes_and_nested_archives_in_payloads_are_not_read_as_records(
    spark, tmp_path
):
    rng = random.Random(1)
    nested_archive = b"".join(
        make_gzip_member(f"inner{n}", rng.randbytes(3_000)) for n in range(50)
    )
    blocks = [
        nested_archive,
        b"\x1f\x8b\x08" * 500,
        gzip.compress(b"plain gzip") * 50,
        rng.randbytes(70_000),
        nested_archive,
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(make_gzip_member(n, block, level=0) for n, block in enumerate(blocks))
    )
    actual = to_tuples(
        read_warc(spark, str(tmp_path), 5_000).select("record_id", "payload")
    )
    assert sorted(actual) == [(f"<urn:n:{n}>", block) for n, block in enumerate(blocks)]


@pytest.mark.parametrize(
    "damage", [slice(0, 2), slice(150_000, 150_010), slice(-5, None)]
)
def test_corrupt_archive_raises_instead_of_skipping_records(spark, tmp_path, damage):
    content = bytearray(
        b"".join(
            make_gzip_member(n, random.Random(n).randbytes(3_000)) for n in range(100)
        )
    )
    del content[damage]
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_warc(spark, str(tmp_path), 10_000).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new")).collect()
        == []
    )
    assert build_payload_index(read_warc(spark, str(tmp_path / "new"))).collect() == []
