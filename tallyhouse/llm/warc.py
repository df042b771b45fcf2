"""Read and write WARC archives as a DataFrame of chunks, keyed by record ID and chunk number.

Pages are split into chunks and streamed into archives. Reading streams them back as chunks with a running
payload digest. Streaming holds one chunk in memory regardless of payload size, and payloads are only shuffled
when there are too many duplicates to broadcast their digests.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import let
from tallyhouse.llm.buffers import SLICE_BYTES, as_list
from tallyhouse.llm.corpus import coalesce_text
from tallyhouse.llm.task_files import (
    MANIFEST,
    require_empty_folder,
    create_file,
    repartition_files,
    new_file_name,
    open_file,
)
from tallyhouse.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    map_batches,
    split_text_batches,
)
from tallyhouse.llm.warc_format import Chunk, WarcError, read_records, write_record
from tallyhouse.operators.joins import lookup_join, lookup_join_broadcast_if_small
from tallyhouse.scratch import materialize
from tallyhouse.sources.filesystem import Folder

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 1000

_WRITE_COLUMNS = [
    "record_id",
    "chunk_no",
    "warc_headers",
    "http_headers",
    "data",
    "is_last",
]
_CHUNKS_DDL = (
    "record_id string, chunk_no int, warc_headers string, http_headers binary, data binary, is_last boolean, "
    "payload_bytes long, payload_sha1 string, digest_matches boolean"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunked WARC record for each (``page_id``, ``url``, ``html``) row, dated ``captured_at`` or now.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is stored
    as a response record, and the rest become revisit records that reference it. A null ``page_id`` sorts lowest,
    null HTML is treated as empty, and a null URL becomes ``about:blank``. Duplicate input rows produce duplicate
    records with the same record ID.
    """
    page_id = F.col("page_id").cast("long")
    url = F.col("url")
    payload = coalesce_text("html").cast("binary")
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    hashed = pages.select(page_id, url, payload.alias("payload")).withColumn(
        "content", F.sha2("payload", 256)
    )
    records = hashed.withColumn(
        "record_id", _make_record_id(F.to_json(F.struct("page_id", "url", "content")))
    )
    by_content = records.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_record_id = F.max(F.struct("page_id", "record_id"))["record_id"]
    canonical_records = by_content.agg(
        canonical_record_id.alias("stored"), F.count("*").alias("n")
    )
    records = lookup_join_broadcast_if_small(
        records, materialize(canonical_records.filter("n > 1").drop("n")), "content"
    )

    refers_to = F.nullif(F.col("stored"), F.col("record_id"))
    body = F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b""))
    http_headers = F.concat(
        F.lit(_HTTP_HEADERS), F.length("payload"), F.lit("\r\n\r\n")
    ).cast("binary")
    header_fields = {
        "WARC-Type": F.when(refers_to.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(_escape_url(url), F.lit("about:blank")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": F.when(refers_to.isNotNull(), _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers).cast("long") + F.length(body),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        for name, value in header_fields.items()
    ]
    chunked_records = records.select(
        "record_id",
        F.concat_ws("", *header_lines).alias("warc_headers"),
        http_headers.alias("http_headers"),
        let(body, lambda content: _split_into_chunks(content, chunk_bytes)).alias(
            "chunks"
        ),
    )
    return chunked_records.select(
        "record_id", "warc_headers", "http_headers", F.inline("chunks")
    ).select(*_WRITE_COLUMNS)


def write_archives(
    chunks: DataFrame, folder: Folder, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Stream chunks into ``.warc.gz`` files, rolling over after the record that reaches ``archive_bytes``.

    Each record's chunks must be contiguous and in order, as returned by ``build_page_chunks`` and
    ``read_archives``; after a shuffle, use ``sort_chunks_by_record``. A missing or out-of-order chunk fails the job.
    """
    root = require_empty_folder(folder)

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            zip(*map(as_list, batch.columns))
            for batch in split_text_batches(batches, "data")
        )
        for file_index, first_row in enumerate(rows):
            file_name = new_file_name(file_index, ".warc.gz")
            with create_file(f"{root}/{file_name}") as sink:
                for n_records, row in enumerate(chain([first_row], rows), 1):
                    record_id, _, warc_headers, http_headers, _, _ = row
                    write_record(
                        sink,
                        warc_headers,
                        http_headers,
                        _iter_payload(record_id, chain([row], rows)),
                    )
                    if sink.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    map_batches(
        chunks.select(*_WRITE_COLUMNS), write_partition, "file string, n_records long"
    ).write.parquet((folder / MANIFEST).path)


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition and sort chunks by record for ``write_archives``. Each record must have a unique ID."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def read_archives(folder: Folder, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read chunks from the archives in a folder's manifest, or from all its WARC files if there is no manifest.

    ``payload_bytes`` and ``payload_sha1`` are cumulative within a record. On the last chunk, ``digest_matches``
    reports whether the declared digest matches the payload. A truncated or malformed archive fails the job.
    """
    schema = ddl_to_arrow_schema(_CHUNKS_DDL)

    def read_partition(batches: Batches) -> Batches:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            with open_file(uri) as file:
                stream = (
                    pa.CompressedInputStream(file, "gzip")
                    if uri.endswith(".gz")
                    else file
                )
                for chunk_batch in _batch_chunks(
                    read_records(io.BufferedReader(stream, 1 << 20), chunk_bytes)
                ):
                    yield pa.record_batch(list(zip(*chunk_batch)), schema)

    return map_batches(
        repartition_files(_list_archives(folder)), read_partition, _CHUNKS_DDL
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return the IDs, ``url``, ``record_type``, payload size and payload SHA-1 of each record read.

    Revisit records take their size, SHA-1 and ``refers_to`` page ID from the referenced response record.
    All three are null if that response is missing.
    """
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            extract_warc_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            extract_warc_field("WARC-Target-URI").alias("url"),
            extract_warc_field("WARC-Type").alias("record_type"),
            extract_warc_field("WARC-Refers-To").alias("response_id"),
            "payload_bytes",
            F.col("payload_sha1").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    non_revisits = records.filter(~is_revisit)
    responses = non_revisits.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_columns
    ).distinct()
    revisits = lookup_join(
        records.filter(is_revisit).drop(*payload_columns), responses, "response_id"
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def extract_warc_field(name: str) -> Column:
    """Extract a field's value from a chunk's ``warc_headers``, or null if the field is absent."""
    pattern = rf"\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)"
    return F.get(
        F.regexp_extract_all(F.concat(F.lit("\n"), "warc_headers"), F.lit(pattern)), 0
    )


def _list_archives(folder: Folder) -> DataFrame:
    if (folder / MANIFEST).exists():
        manifest = folder.spark.read.schema("file string").parquet(
            (folder / MANIFEST).path
        )
        return manifest.select(
            F.concat(F.lit(f"{folder.absolute_path()}/"), "file").alias("uri")
        )
    reader = folder.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}"
    )
    return reader.load(folder.path).select(F.col("path").alias("uri"))


def _make_record_id(record_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that references to a record stay valid across task retries."""
    return F.regexp_replace(
        F.md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _escape_url(url: Column) -> Column:
    """Percent-encode line breaks, tabs and spaces in a URL to prevent header injection."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _split_into_chunks(content: Column, chunk_bytes: int) -> Column:
    last_chunk_no = F.greatest(
        F.ceil(F.length(content) / chunk_bytes).cast("int") - 1, F.lit(0)
    )

    def build_chunk(chunk_no: Column) -> Column:
        data = F.substring(content, chunk_no * chunk_bytes + 1, F.lit(chunk_bytes))
        return F.struct(
            chunk_no.alias("chunk_no"),
            data.alias("data"),
            (chunk_no == last_chunk_no).alias("is_last"),
        )

    return F.transform(F.sequence(F.lit(0), last_chunk_no), build_chunk)


def _iter_payload(record_id: str, rows: Iterator[tuple]) -> Iterator[bytes]:
    """Consume one record's chunks from ``rows`` and yield their data, validating the chunk order."""
    for expected_chunk_no, (row_record_id, chunk_no, _, _, data, is_last) in zip(
        count(), rows
    ):
        if (row_record_id, chunk_no) != (record_id, expected_chunk_no):
            break
        yield data
        if is_last:
            return
    raise WarcError(f"a chunk of record {record_id} is missing or out of order")


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += (
            len(chunk.data) + len(chunk.warc_headers) + len(chunk.http_headers)
        )
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
