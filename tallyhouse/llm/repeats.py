"""Cross-document substring deduplication using suffix arrays over a prefix-free parse.

Each task parses its texts into phrases (see ``prefix_free``), resolves duplicate phrases locally, and
partitions the rest into buckets by closing trigger. Buckets are sorted independently. A bucket too large for
memory is sorted in chunks, and its unresolved phrases are repartitioned by a longer key. Any that remain
unresolved are compared substring by substring in a Spark aggregation. Task memory is therefore independent of
how often a passage occurs, and every match is verified against the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import let
from tallyhouse.llm import prefix_free
from tallyhouse.llm.buffers import as_list, offsets_to_parent_indices
from tallyhouse.llm.corpus import unpack_row_struct, coalesce_text
from tallyhouse.llm.phrase_blocks import (
    BLOCK_SCHEMA,
    decode_blocks,
    encode_location_block,
    read_places,
    encode_blocks,
)
from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.session import setting, get_shuffle_partitions

MIN_LENGTH = 50
BUCKET_BYTES = 12 << 20
FAN_OUT = 1024

_MAX_LENGTH = 1000
_MAX_CHARACTER_BYTES = 4
_PHRASE_BYTES_PER_BYTE = 3.3
_BUCKETS_PER_TASK = 64
_DOCUMENT_KEY = ["doc_id", "variant"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
# Each row is either a repeated span (end is set) or an unresolved phrase (end is null).
_MATCH_SCHEMA = (
    "doc_id long, variant long, start int, lead short, phrase binary, end int"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_KeyedPhrases = Callable[
    [pa.RecordBatch, int], Iterable[tuple[pa.RecordBatch, np.ndarray]]
]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. ``length`` is the minimum repeat size in bytes; the other fields only affect partitioning.

    A task sorts about ``bucket_bytes`` of phrases at a time. Each shuffle splits at most ``fan_out`` ways, which
    keeps blocks large enough to compress. Higher bucket counts take multiple passes, as in a radix sort.
    """

    length: int = MIN_LENGTH
    bucket_bytes: int = BUCKET_BYTES
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if not prefix_free.TRIGGER_BYTES < self.length <= _MAX_LENGTH:
            raise ValueError(
                f"length must be above {prefix_free.TRIGGER_BYTES} and at most {_MAX_LENGTH}"
            )


def mark_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add a ``repeats`` column with the maximal repeated byte ranges (``start``, ``end``) of each UTF-8 text.

    A byte is repeated if it is part of a substring of ``search.length`` bytes that also occurs in a document
    with a smaller id. Repeats within a document or between rows with the same id are ignored. Rows with a null
    id are excluded from comparison, and empty or short texts have no repeats.
    """
    return unpack_row_struct(_with_repeats(docs, search), {"repeats": F.col("repeats")})


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the ranges found by ``mark_repeats`` from ``text``, keeping all rows.

    A partially repeated character is removed entirely. Null text stays null.
    """
    text = F.col("row.text")
    deduplicated = let(
        text.cast("binary"),
        lambda content: _remove_ranges(
            content, _expand_to_char_boundaries(content, F.col("repeats"))
        ),
    )
    return unpack_row_struct(
        _with_repeats(docs, search), {"text": F.when(text.isNotNull(), deduplicated)}
    )


def strip_repeated_bytes(text: Column, repeats: Column) -> Column:
    """Return the bytes of ``text`` outside the ``repeats`` ranges. This may split a multi-byte character."""
    return let(
        text.cast("binary"), lambda content: _remove_ranges(content, repeats)
    ).cast("binary")


def _remove_ranges(content: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.length(content))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def _expand_to_char_boundaries(content: Column, ranges: Column) -> Column:
    """Expand byte ranges to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        def advance(position: Column, _: Column) -> Column:
            is_continuation_byte = F.substring(content, position + 1, F.lit(1)).between(
                b"\x80", b"\xbf"
            )
            return F.when(is_continuation_byte, position + direction).otherwise(
                position
            )

        return F.aggregate(
            F.sequence(F.lit(2), F.lit(_MAX_CHARACTER_BYTES)), offset, advance
        )

    return F.transform(
        ranges,
        lambda r: F.struct(
            find_boundary(r["start"], -1).alias("start"),
            find_boundary(r["end"], 1).alias("end"),
        ),
    )


def _with_repeats(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    stats = docs.agg(
        F.sum(F.octet_length("text")), F.count("doc_id") > F.count_distinct("doc_id")
    )
    n_bytes, has_duplicate_ids = stats.first()
    # A constant variant takes no space in the blocks, so only hash the text when ids are not unique.
    variant = (
        F.xxhash64(coalesce_text()) if has_duplicate_ids else F.lit(0).cast("long")
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long"),
        variant.alias("variant"),
    )
    texts = rows.filter(F.col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEY, coalesce_text("row.text").alias("text")
    )
    repeats = _merge_spans(_find_repeated_spans(texts, n_bytes or 0, search))
    marked = lookup_join(rows, repeats, _DOCUMENT_KEY, skew_of=rows.select("doc_id"))
    return marked.withColumn("repeats", F.coalesce("repeats", F.array()))


def _find_repeated_spans(
    texts: DataFrame, n_bytes: int, search: RepeatSearchConfig
) -> DataFrame:
    spans = []
    unresolved = texts
    estimated_bytes = n_bytes * _PHRASE_BYTES_PER_BYTE
    for keyed in (_key_phrases_by_trigger, prefix_free.halves):
        results = _find_repeats_by_bucket(unresolved, keyed, estimated_bytes, search)
        spans.append(results.filter(F.col("end").isNotNull()).select(*_SPAN_COLUMNS))
        unresolved = results.filter(F.col("end").isNull())
        estimated_bytes = unresolved.agg(2 * F.sum(F.length("phrase"))).first()[0]
        if not estimated_bytes:
            return union_all(spans)
    return union_all([*spans, _find_skewed_repeats(unresolved, search.length)])


def _key_phrases_by_trigger(
    docs: pa.RecordBatch, length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    return (
        (phrases, prefix_free.hash_triggers(phrases))
        for phrases in prefix_free.parse_phrases(docs, length)
    )


def _find_repeats_by_bucket(
    df: DataFrame,
    keyed: _KeyedPhrases,
    estimated_bytes: float,
    search: RepeatSearchConfig,
) -> DataFrame:
    """Partition the phrases from ``df`` (about ``estimated_bytes`` in total) into buckets and find repeats in each."""
    spark = df.sparkSession
    min_buckets = max(math.ceil(estimated_bytes / search.bucket_bytes), 1)
    n_tasks = max(
        min(min_buckets, get_shuffle_partitions(spark)),
        math.ceil(min_buckets / _BUCKETS_PER_TASK),
    )
    buckets_per_task = math.ceil(min_buckets / n_tasks)
    width = 1
    while width * search.fan_out < n_tasks * buckets_per_task:
        width *= search.fan_out

    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(
            n_tasks, (F.col("bucket") / buckets_per_task).cast("int")
        ).sortWithinPartitions("bucket")

    blocks = map_batches(
        df,
        partial(_partition_phrases, keyed, search, n_tasks * buckets_per_task, width),
        BLOCK_SCHEMA,
    )
    while width := width // search.fan_out:
        blocks = map_batches(
            shuffle_by_bucket(blocks),
            partial(_repartition_blocks, search, width),
            BLOCK_SCHEMA,
        )
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(
            map_batches(
                shuffle_by_bucket(blocks),
                partial(_search_buckets, search),
                _MATCH_SCHEMA,
            )
        )


def _partition_phrases(
    keyed: _KeyedPhrases,
    search: RepeatSearchConfig,
    n_buckets: int,
    width: int,
    batches: Batches,
) -> Batches:
    for batch in batches:
        for phrases, keys in keyed(batch, search.length):
            is_duplicate = prefix_free.is_duplicate_phrase(phrases)
            if is_duplicate.any():
                yield encode_location_block(phrases.filter(is_duplicate), n_buckets)
            yield encode_blocks(
                phrases, np.flatnonzero(~is_duplicate), keys % n_buckets, width
            )


def _repartition_blocks(
    search: RepeatSearchConfig, width: int, batches: Batches
) -> Batches:
    def reencode_phrases(
        phrases: pa.RecordBatch, buckets: np.ndarray, _: bool
    ) -> Batches:
        yield encode_blocks(phrases, np.arange(len(phrases)), buckets, width)

    return _process_block_groups(
        batches,
        width * search.fan_out,
        2 * search.bucket_bytes,
        reencode_phrases,
        lambda resolved: [resolved],
    )


def _search_buckets(search: RepeatSearchConfig, batches: Batches) -> Batches:
    def search_phrases(
        phrases: pa.RecordBatch, _: np.ndarray, is_complete: bool
    ) -> Batches:
        repeats = prefix_free.find_repeats(phrases, search.length)
        starts = phrases["start"].to_numpy()
        yield _build_span_batch(
            phrases, starts + repeats.first, starts + repeats.last + search.length
        ).filter(repeats.count > 0)
        if not is_complete:
            n_suffixes = (
                pc.binary_length(phrases["phrase"]).to_numpy() - search.length + 1
            )
            yield phrases.append_column(
                "end", pa.nulls(len(phrases), pa.int32())
            ).filter(repeats.count < n_suffixes)

    def decode_resolved_spans(resolved: pa.RecordBatch) -> Batches:
        for locations in map(read_places, as_list(resolved["places"])):
            yield _build_span_batch(
                locations, locations["start"], locations["start"] + locations["size"]
            )

    return _process_block_groups(
        batches, 1, 2 * search.bucket_bytes, search_phrases, decode_resolved_spans
    )


def _process_block_groups(
    batches: Batches,
    width: int,
    max_bytes: int,
    on_phrases: Callable[[pa.RecordBatch, np.ndarray, bool], Batches],
    on_resolved: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> Batches:
    """Group sorted blocks into ranges of ``width`` buckets and process each group in chunks of about ``max_bytes``.

    ``on_phrases`` also receives a flag indicating whether the chunk contains its entire group.
    """
    buffer = []
    buffered_bytes = 0
    current_group = None
    is_complete = True
    for batch in batches:
        yield from on_resolved(batch.filter(batch["phrases"].is_null()))
        for bucket, locations, phrases in zip(*map(as_list, batch.drop_null().columns)):
            is_same_group = bucket // width == current_group
            if buffer and (buffered_bytes > max_bytes or not is_same_group):
                yield from on_phrases(
                    *decode_blocks(buffer), is_complete and not is_same_group
                )
                buffer = []
                buffered_bytes = 0
                is_complete = not is_same_group
            buffer.append((read_places(locations), phrases))
            buffered_bytes = buffered_bytes + int(buffer[-1][0]["size"].sum())
            current_group = bucket // width
    if buffer:
        yield from on_phrases(*decode_blocks(buffer), is_complete)


def _build_span_batch(
    locations: pa.RecordBatch | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    key_columns = {name: np.array(locations[name]) for name in _DOCUMENT_KEY}
    null_columns = {
        "lead": pa.nulls(len(starts), pa.int16()),
        "phrase": pa.nulls(len(starts), pa.binary()),
    }
    return pa.record_batch(
        key_columns
        | {"start": starts.astype(np.int32)}
        | null_columns
        | {"end": ends.astype(np.int32)}
    )


def _find_skewed_repeats(phrases: DataFrame, length: int) -> DataFrame:
    """Find repeats among phrases too skewed to partition by key, by exploding them into one row per substring."""
    substrings = phrases.withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), F.length("phrase") - length))
    ).select(
        *_DOCUMENT_KEY,
        (F.col("start") + F.col("skipped")).alias("start"),
        F.substring("phrase", F.col("skipped") + 1, F.lit(length)).alias("string"),
    )
    min_doc_ids = substrings.groupBy("string").agg(F.min("doc_id").alias("earliest"))
    duplicates = lookup_join(substrings, min_doc_ids, "string", "inner").filter(
        F.col("doc_id") > F.col("earliest")
    )
    return duplicates.select(
        *_DOCUMENT_KEY, "start", (F.col("start") + length).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into maximal ranges.

    The collected set is bounded because a document has fewer distinct spans than bytes.
    """

    def merge(batches: Batches) -> Batches:
        for batch in batches:
            packed = batch["spans"].flatten().to_numpy()
            row_prefix = (
                offsets_to_parent_indices(batch["spans"].offsets.to_numpy()) << 32
            )
            starts = np.sort(row_prefix | packed >> 32)
            ends = np.sort(row_prefix | packed & 0xFFFFFFFF)
            has_gap_after = starts[1:] > ends[:-1]
            starts = starts[np.append(True, has_gap_after)]
            ends = ends[np.append(has_gap_after, True)]
            merged = pa.StructArray.from_arrays(
                [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
            )
            offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield batch.select(_DOCUMENT_KEY).append_column(
                "repeats", pa.ListArray.from_arrays(offsets, merged)
            )

    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_doc = (
        spans.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(packed).alias("spans"))
    )
    return map_batches(
        spans_by_doc,
        merge,
        "doc_id long, variant long, repeats array<struct<start: int, end: int>>",
    )
