"""Tests for chunked writing and reading of WARC archives. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import io
import re
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from itertools import accumulate, repeat
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import queries
from tallyhouse.llm.warc import (
    summarize_records,
    sort_chunks_by_record,
    build_page_chunks,
    read_archives,
    write_archives,
)
from tallyhouse.llm.warc_format import WarcError, read_records, write_record
from tallyhouse.operators.frames import create_local_dataframe
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
    write_corpus,
)


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def expected_records(rows):
    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        max_page_id = max(
            (
                other_id
                for other_id, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        refers_to = (
            max_page_id if len(payload) >= 1000 and page_id != max_page_id else None
        )
        record_type = "response" if refers_to is None else "revisit"
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), record_type, refers_to)
        )
    return Counter(expected)


def test_archived_pages_round_trips_sample_pages(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", ["page_id", "html"])
    assert Counter(
        collect_tuples(queries.archived_pages(spark, sample_dir))
    ) == expected_records(rows)


def test_only_large_duplicate_payloads_become_revisit_records(sharded_spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40
    duplicates = [
        (page_id, html)
        for page_id, html in enumerate(
            ["é" * 500, "x" * 999, warc_like_html] * 150, 100
        )
    ]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        duplicates[0],
        duplicates[-1],
        (None, warc_like_html),
    ]
    actual = collect_tuples(
        queries.archived_pages(sharded_spark, write_corpus(tmp_path, rows))
    )
    assert Counter(actual) == expected_records(rows)


def test_chunks_have_running_digest_and_can_be_rearchived(spark, folder):
    html = prose(0, 2000)
    url = "http://example.org/a b\r\nWARC-Type: forged"
    source_df = with_clashing_columns(
        pages(spark, [(1, url, html), (2, None, None), (3, None, "x" * 2000)])
    )
    write_archives(
        build_page_chunks(
            source_df, datetime(2020, 1, 2, tzinfo=UTC), chunk_bytes=1000
        ),
        folder / "first",
        1,
    )
    chunks_df = read_archives(folder / "first", chunk_bytes=4096)
    long_page_chunks = (
        chunks_df.filter("warc_headers LIKE '%example.org%'")
        .orderBy("chunk_no")
        .collect()
    )
    prefixes = list(accumulate(chunk.data for chunk in long_page_chunks))
    assert prefixes[-1] == html.encode() and len(prefixes) == -(
        -len(prefixes[-1]) // 4096
    )
    assert [(c.payload_bytes, c.payload_sha1) for c in long_page_chunks] == [
        (len(p), sha1(p).hexdigest()) for p in prefixes
    ]
    assert [chunk.digest_matches for chunk in long_page_chunks] == [
        *repeat(None, len(prefixes) - 1),
        True,
    ]

    contents = [
        gzip.decompress(file.read_bytes())
        for file in Path(folder.path, "first/data").iterdir()
    ]
    assert len(contents) == 3
    for content in contents:
        header, _, block = content.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2020-01-02T00:00:00Z" in header
        )
        assert (
            block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )

    write_archives(sort_chunks_by_record(chunks_df.repartition(3)), folder / "second")
    records_df = summarize_records(read_archives(folder / "second")).select(
        "page_id", "url", "payload_bytes"
    )
    escaped_url = "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
    assert sorted(collect_tuples(records_df)) == [
        (1, escaped_url, len(prefixes[-1])),
        (2, "about:blank", 0),
        (3, "about:blank", 2000),
    ]


def test_write_fails_on_missing_chunk(spark, folder):
    chunks_df = build_page_chunks(pages(spark, [(1, None, "abcdef")]), chunk_bytes=2)
    with pytest.raises(PySparkException, match="missing or out of order"):
        write_archives(chunks_df.filter("chunk_no != 1"), folder)


def test_reads_third_party_archives_without_manifest(spark, folder):
    digest = base64.b32encode(sha1(b"hello").digest())
    template = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:%s\r\ncontent-length:5\r\n\r\n%s\r\n\r\n"
    folder.write_file("plain.warc", template % (digest, b"hello"))
    folder.write_file(
        "deep/altered.warc.gz", gzip.compress(template % (digest, b"jello"))
    )
    actual = collect_tuples(read_archives(folder).select("data", "digest_matches"))
    assert sorted(actual) == [(b"hello", True), (b"jello", False)]


@pytest.mark.parametrize(
    "content",
    [b"junk\r\n", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_malformed_archive_raises_warc_error(content):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(content), 4))


def test_streams_large_payload_with_bounded_memory():
    payload_size = 64 << 20
    block = bytes(1 << 16)
    archive = io.BytesIO()
    tracemalloc.start()
    write_record(
        archive,
        f"Content-Length: {payload_size}\r\n",
        b"",
        repeat(block, payload_size // len(block)),
    )
    archive.seek(0)
    bytes_read = sum(
        len(chunk.data)
        for chunk in read_records(gzip.GzipFile(fileobj=archive), len(block))
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == payload_size and peak_memory < 4 << 20
