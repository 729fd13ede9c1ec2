"""Test WARC archive round trips. All pages and records are synthetic."""

import gzip
import json
import zlib
from random import Random

import pytest
from pyspark.errors import PythonException

from tests.helpers import row_counts, make_df
from tests.llm.helpers import with_columns_named
from tierhouse.llm import warc
from tierhouse.llm.warc_records import format_record

PAGES_SCHEMA = "page_id long, url string, html string"

RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n over two lines\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    format_record(
        {"WARC-Type": "resource"}, b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    ),
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "x:large"},
        Random(1).randbytes(3_000_000),
    ),
]


def members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


def round_trip(pages, folder):
    single_stream_dir = str(folder / "as one stream")
    indexed_dir = str(folder / "100% indexed")
    warc.write_pages(pages, single_stream_dir)
    warc.normalise(pages.sparkSession, single_stream_dir, indexed_dir)
    return warc.resolve_revisits(
        warc.read_records(warc.read_index(pages.sparkSession, indexed_dir), indexed_dir)
    )


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (1, "http://a/", large_html),
        (9, None, large_html),
        (5, "http://a/\r\nEvil: 1", large_html),
        (2, "", small_html),
    ]
    rows += [
        (3, "http://b/", small_html),
        (4, None, None),
        (6, None, ""),
        (1, "http://a/", large_html),
        (9, None, large_html),
    ]
    pages = with_columns_named(
        make_df(PAGES_SCHEMA, *rows), "payload", "digest", "original"
    ).repartition(2, "page_id")
    actual = round_trip(pages, tmp_path).select(
        "page_id", "payload", "record_type", "original_page_id"
    )
    expected_metadata = {True: ("revisit", "9"), False: ("response", None)}
    assert row_counts(actual) == row_counts(
        [
            (str(page_id), (html or "").encode(), *expected_metadata[page_id in (1, 5)])
            for page_id, _, html in rows
        ]
    )
    streams = [
        list(members(file.read_bytes()))
        for file in (tmp_path / "as one stream").glob("*.warc.gz")
    ]
    assert {len(stream) for stream in streams} == {1}
    assert sum(stream[0].count(large_html.encode()) for stream in streams) == 2


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, inbox, tmp_path):
    content = b"".join(RECORDS)
    (inbox / "whole.warc.gz").write_bytes(gzip.compress(content, 1))
    (inbox / "cut anywhere.warc.gz").write_bytes(
        gzip.compress(content[:30]) + gzip.compress(content[30:], 1)
    )
    indexed_dir = tmp_path / "indexed"
    warc.normalise(spark, str(inbox), str(indexed_dir))
    for name in ("whole.warc.gz", "cut anywhere.warc.gz"):
        archive = (indexed_dir / name).read_bytes()
        index = list(
            map(json.loads, (indexed_dir / f"{name}.idx").read_text().splitlines())
        )
        indexed_records = [
            gzip.decompress(archive[entry["offset"] :][: entry["length"]])
            for entry in index
        ]
        assert indexed_records == list(members(archive)) == RECORDS

    filtered_index = warc.read_index(spark, str(indexed_dir)).filter(
        "url = 'x:large' AND archive = 'whole.warc.gz'"
    )
    assert row_counts(
        warc.read_records(filtered_index, str(indexed_dir)).select("payload")
    ) == row_counts([(Random(1).randbytes(3_000_000),)])
    with pytest.raises(FileExistsError):
        warc.normalise(spark, str(inbox), str(indexed_dir))


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[1])[:-12],
        gzip.compress(RECORDS[1][:-9]),
        gzip.compress(b"junk\r\n"),
        b"no gzip",
    ],
    ids=["cut stream", "cut record", "no record", "no gzip"],
)
def test_corrupt_archive_is_named_in_error_and_not_published(
    spark, inbox, tmp_path, content
):
    (inbox / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz"):
        warc.normalise(spark, str(inbox), str(tmp_path / "indexed"))
    assert not list((tmp_path / "indexed").iterdir())


def test_handles_empty_table(spark, tmp_path):
    assert round_trip(make_df(PAGES_SCHEMA), tmp_path).isEmpty()
