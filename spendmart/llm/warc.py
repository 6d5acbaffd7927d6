"""A deduplicating writer and a splittable reader for WARC archives (ISO 28500) with one gzip member per record.

Tasks access the files through ``pyarrow.fs``, so the folder must be shared by all executors and use a scheme
that Arrow supports, such as ``file``, ``hdfs``, ``s3`` or ``gs``.
"""

import base64
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sha1,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendmart.llm.batches import SLICE_BYTES
from spendmart.llm.corpus import stage
from spendmart.operators.joins import apply_lookups
from spendmart.sources.files import Folder

WARC_SUFFIX = ".warc.gz"
SPLIT_BYTES = 8 * 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_BYTES = 64 * 1024
_INFLATE_BYTES = 4 * 1024
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is required.
_STORED_BLOCK_BYTES = 65_535
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE = "%/:=&?~#+!$,;'@()*[]"


class DamagedArchive(ValueError):
    """Raised when an archive has no valid record at an offset where one is expected."""


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row into a new ``folder``; return ``(file, size, records)``.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a ``response``, and the others as ``revisit`` records
    that refer to it and have no payload. Rows that tie for the largest id are all responses, and null ids sort
    lowest. A null url is written as ``about:blank``, and invalid URL characters are percent-encoded. Duplicate rows
    produce duplicate records, other columns are ignored, and empty input produces no files.

    Each task writes one hidden temporary file and then renames it, so a retried task overwrites its own output.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.children(""):
        raise FileExistsError(f"{folder} is not empty.")
    output_dir.make_folder("")

    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("digest")
    )
    digests = stage(
        payloads.select("digest", "page_id", "url", F.length("payload").alias("size")),
        "payload-digests",
    )
    originals = (
        digests.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where(col("pages") > 1)
        .select(
            "digest",
            col("original.page_id").alias("original_id"),
            col("original.url").alias("original_url"),
        )
    )
    joined_df = apply_lookups(
        payloads, [(stage(originals, "originals"), "digest", "left")], keys_like=digests
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_partition, folder=output_dir.location, date=date)
    return stage(
        joined_df.mapInArrow(
            write_partition, "file string, size bigint, records bigint"
        ),
        "archives",
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files in ``folder`` into a DataFrame with ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes``, with no index required. A task scans its split for the first
    gzip member that decodes as a record, then reads every record that starts in the split, even if it ends beyond it.
    ``payload`` is the record's block without the HTTP headers, and ``payload_digest`` is the declared SHA-1 in hex.
    Missing headers are null. A corrupt file raises ``DamagedArchive`` instead of silently dropping records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_SUFFIX}")
        .load(folder)
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.where(col("length") > 0).select(
        "path", "length", explode(split_starts).alias("start")
    )
    # Split rows are tiny but expensive to process, so set the partition count explicitly.
    total_bytes = files.agg(zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        total_bytes // SPLIT_BYTES, spark.sparkContext.defaultParallelism
    )
    read_splits = partial(_read_splits, split_bytes=split_bytes)
    return splits.repartitionByRange(num_partitions, "path", "start").mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` and ``url`` for each record.

    Size and SHA-1 are computed from the actual payloads. A revisit takes both from the response it refers to,
    with that response's page id as ``refers_to``; all three are null if the response is missing from ``records``.
    """
    metrics = [
        F.length("payload").cast("bigint").alias("bytes"),
        sha1("payload").alias("sha1"),
    ]
    index = stage(
        records.select(
            "page_id", "url", "record_type", "record_id", "refers_to_record", *metrics
        ),
        "index",
    )
    is_revisit = col("record_type") == "revisit"
    referenced_ids = (
        index.where(is_revisit)
        .select(col("refers_to_record").alias("record_id"))
        .distinct()
    )
    responses = (
        index.where(~is_revisit)
        .select("record_id", struct("page_id", "bytes", "sha1"))
        .distinct()
    )
    responses = stage(
        responses.join(referenced_ids, "record_id").toDF(
            "refers_to_record", "response"
        ),
        "responses",
    )
    return apply_lookups(index, [(responses, "refers_to_record", "left")]).select(
        "page_id",
        when(is_revisit, col("response.bytes"))
        .otherwise(col("bytes"))
        .alias("payload_bytes"),
        when(is_revisit, col("response.sha1"))
        .otherwise(col("sha1"))
        .alias("payload_digest"),
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        "url",
    )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path. Hadoop paths are not percent-encoded and use ``s3a``."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, root = _resolve_file_system(folder)
    name = f"part-{TaskContext.get().partitionId():05d}{WARC_SUFFIX}"
    temp_path = f"{root}/.{uuid4().hex}"
    size = num_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            size += stream.write(
                zlib.compress(_serialize_record(date, **page), wbits=_GZIP_WBITS)
            )
            num_records += 1
    file_system.move(temp_path, f"{root}/{name}")
    yield pa.RecordBatch.from_pylist(
        [{"file": f"{folder}/{name}", "size": size, "records": num_records}]
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    def encode_target_uri(page_url: str | None) -> str:
        return quote(page_url, safe=_URL_SAFE) if page_url else "about:blank"

    def build_record_id(record_page_id: int | None, page_url: str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page_url} {record_page_id} {digest.hex()} {date}').urn}>"

    is_revisit = original_id is not None and original_id != page_id
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original_id, original_url),
            "WARC-Refers-To-Target-URI": encode_target_uri(original_url),
            "WARC-Refers-To-Date": date,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = _resolve_file_system(split["path"])
        with file_system.open_input_file(path) as file:
            reader = _WarcReader(file, split["path"], split["length"])
            for record in reader.starting_in(
                split["start"], min(split["start"] + split_bytes, split["length"])
            ):
                rows.append(record)
                buffered_bytes += record["length"] + len(record["payload"])
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


class _WarcReader:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, file: pa.NativeFile, name: str, size: int):
        self._file = file
        self._name = name
        self._size = size
        self._buffer, self._buffer_start = b"", 0

    def starting_in(self, start: int, end: int) -> Iterator[dict]:
        """Yield the records that start in the byte range ``[start, end)``."""
        offset = (
            0
            if start == 0
            else next(filter(self._is_boundary, self._candidates(start, end)), None)
        )
        if offset is None:
            return
        while offset < end:
            record = self._record_at(offset)
            offset += record["length"]
            yield record
        # The next task silently skips this offset if it fails the boundary check, so report any corruption here.
        self._follow(offset)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _READ_BYTES):
            data = self._read(
                offset, min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            pos = -1
            while (pos := data.find(_GZIP_MAGIC, pos + 1)) >= 0:
                yield offset + pos

    def _is_boundary(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except DamagedArchive:
            return False
        return True

    def _follow(self, offset: int) -> None:
        """Validate consecutive records from ``offset`` for more than one stored block's length, or until EOF.

        A payload may be a nested archive, which deflate stores verbatim. Its members decode as valid records,
        but the outer member's next block header or trailer interrupts the sequence within that distance.
        """
        limit = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < limit:
            offset += self._record_at(offset)["length"]

    def _record_at(self, offset: int) -> dict:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        try:
            while not decompressor.eof:
                data = self._read(position, _INFLATE_BYTES)
                position += len(data)
                content += decompressor.decompress(data)
                if not data or not b"WARC/".startswith(content[:5]):
                    raise ValueError("the member is cut off or holds no record")
            length = position - len(decompressor.unused_data) - offset
            return {
                "file": self._name,
                "offset": offset,
                "length": length,
                **_parse_record(bytes(content)),
            }
        except (zlib.error, ValueError) as error:
            raise DamagedArchive(f"{self._name} at byte {offset}: {error}") from error

    def _read(self, offset: int, num_bytes: int) -> bytes:
        pos = offset - self._buffer_start
        num_bytes = min(num_bytes, self._size - offset)
        if pos < 0 or pos + num_bytes > len(self._buffer):
            self._buffer, self._buffer_start, pos = (
                self._file.read_at(16 * _READ_BYTES, offset),
                offset,
                0,
            )
        return self._buffer[pos : pos + num_bytes]


def _parse_record(content: bytes) -> dict:
    raw_headers, _, body = content.partition(_BLANK_LINE)
    unfolded_headers = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded_headers.split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", ""))
    if not 0 <= length <= len(body) or body[length:].strip(b"\r\n"):
        raise ValueError("the member is not exactly one record")

    http_headers, payload = None, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        status_and_headers, _, payload = payload.partition(_BLANK_LINE)
        http_headers = status_and_headers.decode("latin-1")
    page_id = headers.get("warc-page-id", "")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload_digest": _parse_sha1_digest(headers.get("warc-payload-digest", "")),
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_sha1_digest(digest: str) -> str | None:
    algorithm, _, value = digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
