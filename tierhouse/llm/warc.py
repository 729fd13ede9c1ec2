"""Write pages to WARC archives, normalise single-stream gzip archives, and read them in parallel.

An archive compressed as a single gzip stream is not splittable. `normalise` decompresses it once, writes each
record as a separate gzip member, and stores the members' offsets in a sidecar index. This gives every task
random access to any record.

Tasks access files through `pyarrow.fs`, so they must be on a shared mount, HDFS or an object store. Each task
writes to a hidden temporary file and then renames it to a name that is stable across retries, so a lost executor
leaves no visible partial or duplicate files.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from math import ceil
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import warc_records as records
from tierhouse.llm.expressions import text_of
from tierhouse.llm.tasks import Batches, as_columns, as_rows, map_batches, map_rows
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.sources.files import Folder
from tierhouse.sources.scratch import materialize, temporary_folder

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"

# Header fields exposed by the index and `read_records`, keyed by column name.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_FIELD_COLUMNS = ", ".join(f"{name} string" for name in _FIELDS)

# Size of a contiguous archive split, and the approximate total bytes read per task.
_SPLIT_BYTES, _TASK_BYTES = 4 << 20, 64 << 20

_GZIP_FRAMING = 16 + zlib.MAX_WBITS


def write_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, level: int = 1
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) into whole-file gzip archives in a new folder.

    The payload is the UTF-8 html, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest id is written as a response and the others as revisit records.
    Duplicate rows are written again, with the same record id.
    """
    target = _create_empty_folder(pages.sparkSession, folder)
    payload = text_of("html").cast("binary").alias("payload")
    rows = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url"), payload
    )
    written_at = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Iterator[Sequence]:
        formatted = (_build_page_record(written_at, *row) for row in as_rows(batches))
        if first := next(formatted, None):
            name = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
            with _atomic_write(target, name) as file:
                _write_member(file, chain([first], formatted), level)
            yield [[name]]

    _run_noop_write(
        map_batches(
            _with_originals(rows, min_revisit_bytes), write_partition, "name string"
        )
    )


def normalise(spark: SparkSession, source: str, folder: str, level: int = 3) -> None:
    """Rewrite every archive in `source` into a new folder, with one gzip member per record and a sidecar index.

    Input archives may have any gzip member layout. Headers and blocks are preserved byte for byte, and memory usage
    does not depend on their size. The index has one JSON line per record. A corrupt archive fails the job with an
    error that names the file.
    """
    target = _create_empty_folder(spark, folder)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(source)
    )
    _run_noop_write(
        map_rows(
            files.select("path"), partial(_normalise_file, target, level), "name string"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's `archive`, `offset`, `length` and main header fields."""
    reader = spark.read.schema(
        f"archive string, offset long, length long, {_FIELD_COLUMNS}"
    )
    return reader.json(folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the main header fields and `payload` of the records in `folder` that the `index` rows point to."""
    spark = index.sparkSession
    root = Folder(spark, folder)
    root_uri = root.uri("")

    def fetch_records(batches: Batches) -> Iterator[tuple]:
        for archive, members in groupby(as_rows(batches), key=lambda member: member[0]):
            filesystem, path = _resolve_filesystem(f"{root_uri}/{archive}")
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
                for _, offset, length in members:
                    file.seek(offset)
                    record = io.BytesIO(
                        zlib.decompress(file.read(length), _GZIP_FRAMING)
                    )
                    header = records.read_header(record)
                    block = b"".join(records.read_block(record, header))
                    yield *map(
                        header.fields.get, _FIELDS.values()
                    ), records.extract_payload(header, block)

    num_partitions = max(
        ceil(root.size("") / _TASK_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sorted_index = (
        index.select("archive", "offset", "length")
        .repartition(num_partitions, "archive", F.floor(F.col("offset") / _SPLIT_BYTES))
        .sortWithinPartitions("archive", "offset")
    )
    return map_batches(
        sorted_index,
        lambda batches: as_columns(fetch_records(batches)),
        f"{_FIELD_COLUMNS}, payload binary",
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill in each revisit record's `columns` and `original_page_id` from the record it refers to.

    Revisits whose original is missing from `records_df` get nulls. Other records are unchanged.
    """
    materialized = materialize(records_df)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    content = F.struct(F.col("page_id").alias("original_page_id"), *columns)
    originals = aggregate_for_skew_join(
        materialized.filter(~is_revisit),
        ["record_id"],
        F.any_value(content).alias("content"),
    )
    lookup = originals.select(F.col("record_id").alias("refers_to"), "content.*")
    revisits = (
        materialized.filter(is_revisit).drop(*columns).join(lookup, "refers_to", "left")
    )
    return materialized.filter(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` that each page revisits, or null. Duplicates are found by comparing digests, not payloads."""
    hashed = pages.withColumn(
        "digest",
        F.when(F.length("payload") >= min_revisit_bytes, F.sha2("payload", 256)),
    )
    with temporary_folder(pages.sparkSession) as scratch:
        candidates = materialize(
            hashed.filter(F.length("payload") >= min_revisit_bytes).drop("payload"),
            scratch,
        )
        originals = aggregate_for_skew_join(
            candidates, ["digest"], F.max(F.struct("page_id", "url")).alias("original")
        )
        revisits = candidates.join(originals, "digest").filter(
            F.col("page_id") < F.col("original.page_id")
        )
        revisits = materialize(
            revisits.select("page_id", "digest", "original").distinct()
        )
    return hashed.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "original"
    )


def _build_page_record(
    written_at: str, page_id: int, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = records.labelled_digest(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{written_at} {record_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": written_at,
        "WARC-Target-URI": records.as_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": records.IDENTICAL_PAYLOAD,
            "WARC-Refers-To": make_record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": records.as_uri(original["url"]),
            "WARC-Refers-To-Date": written_at,
        }
    return records.format_record(
        fields, records.format_http_header(payload) + (b"" if original else payload)
    )


def _normalise_file(target: str, level: int, source: str) -> Iterator[tuple[str]]:
    filesystem, path = _resolve_filesystem(source)
    name = path.rpartition("/")[2]
    try:
        with (
            filesystem.open_input_stream(path, compression=None) as compressed,
            io.BufferedReader(
                gzip.GzipFile(fileobj=compressed, mode="rb"), 1 << 20
            ) as stream,
            _atomic_write(target, name + INDEX_SUFFIX) as index,
            _atomic_write(target, name) as archive,
        ):
            offset = 0
            while header := records.read_header(stream):
                parts = chain(
                    [header.raw],
                    records.read_block(stream, header),
                    [records.END_OF_RECORD],
                )
                length = _write_member(archive, parts, level)
                entry = {"archive": name, "offset": offset, "length": length}
                entry |= {
                    column: header.fields.get(field)
                    for column, field in _FIELDS.items()
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                offset += length
    except (
        records.CorruptArchiveError,
        EOFError,
        gzip.BadGzipFile,
        zlib.error,
    ) as error:
        raise records.CorruptArchiveError(f"{source}: {error}") from error
    yield (name,)


def _write_member(file: BinaryIO, parts: Iterator[bytes], level: int) -> int:
    """Write `parts` as one gzip member, and return its compressed length."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    return sum(file.write(compressor.compress(part)) for part in parts) + file.write(
        compressor.flush()
    )


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing, and rename it to `name` on success."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    file = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with file:
            yield file
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, or reuse an empty one, and return its full URI."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder("")
    return folder.uri("")


def _run_noop_write(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
