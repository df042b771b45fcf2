"""Queries that run each operator on a full table and return one result or digest per document, page or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_sum
from tallyhouse.llm.bpe import BpeCodec
from tallyhouse.llm.corpus import select_id_and_text, read_table
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.odd_sketch import Similarity
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.repeats import mark_repeats, strip_repeated_bytes
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    is_held_out,
    score_toxicity,
    train_toxicity,
)
from tallyhouse.llm.warc import (
    summarize_records,
    build_page_chunks,
    read_archives,
    write_archives,
)
from tallyhouse.scratch import resolve_output_folder

STREAM_END_ID = 1
PACKING_END_ID = 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that repeat an earlier document, and hash the remaining bytes."""
    repeats = F.col("repeats")
    return mark_repeats(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (array_sum(repeats["end"]) - array_sum(repeats["start"])).alias("n_removed"),
        F.size(repeats).cast("long").alias("n_spans"),
        F.sha2(strip_repeated_bytes(F.col("text"), repeats), 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language references, and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return assess_quality(docs).drop("lang", "text")


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and return each one's offset and checksum."""
    output_dir = resolve_output_folder(spark, output, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        DocumentEncoder(STREAM_END_ID, tokenizer_path),
        output_dir,
    )
    return read_token_files(output_dir).select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~is_held_out())))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, then read them back and return each record's payload metadata."""
    output_dir = resolve_output_folder(spark, output, "archives")
    write_archives(build_page_chunks(read_table(spark, data_dir, "pages")), output_dir)
    records = summarize_records(read_archives(output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization, and the id of the one to keep."""
    results = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in a packed sequence of at most 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, DocumentEncoder(PACKING_END_ID, tokenizer_path)).drop(
        "is_leftover", "ids"
    )


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Return each document's connected component, linking pairs with at least ``percent`` five-word shingle similarity."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(percent)
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec.for_corpus(docs, tokenizer_path)
    return docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).select(
        "doc_id",
        _n_tokens(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def _n_tokens() -> Column:
    return (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
