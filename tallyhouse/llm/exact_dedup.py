"""Sort-based exact deduplication using only built-in Spark functions.

The corpus is range-partitioned on splitters drawn from a sample. One task sorts each range, spilling to disk
if needed, and compares each full text with the previous one, so hash collisions cannot cause false matches.
A splitter may fall inside a duplicate group, which spreads a skewed group over many tasks. The resulting
boundary runs, at most two per range, are then merged by comparing their first texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import let
from tallyhouse.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    filter_kept_rows,
    row_key_columns,
)
from tallyhouse.operators.joins import lookup_join_broadcast_if_small
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 30

# Splitters are fixed-width regardless of text length: a text prefix, a SHA-256 digest and a tie-breaker.
_PREFIX_BYTES = 16
_TEXT_KEY_BYTES = _PREFIX_BYTES + 32
_SPLITTER_BYTES = _TEXT_KEY_BYTES + 8


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the group's ``text_sha256`` and ``ROW_KEY`` per row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. Null
    and empty texts form one group. Exactly one row with the smallest id is kept per group, even if that row
    is repeated. Null ids sort last.
    """
    texts = select_id_and_text(docs)
    n_ranges = get_shuffle_partitions(docs.sparkSession)
    splitters = _sample_splitters(texts, n_ranges)
    with_range = _normalise_texts(texts).withColumn(
        "place", let(F.col("sort_key"), lambda key: _place(key, splitters))
    )
    partitioned = with_range.select(
        "doc_id", *ROW_KEY, "content", "text_sha256", "place.*"
    ).repartitionById(n_ranges, "range")
    with_runs = materialize(_assign_duplicate_runs(partitioned))
    joined = lookup_join_broadcast_if_small(
        with_runs, _merge_boundary_runs(with_runs), ["range", "run"]
    )
    representative = F.coalesce("group_keeper", "keeper")
    return joined.select(
        "doc_id",
        representative["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("is_first") & (representative["range"] == F.col("range"))).alias("kept"),
        "text_sha256",
        *ROW_KEY,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _normalise_texts(texts: DataFrame) -> DataFrame:
    content = F.regexp_replace("text", r"\s\s+|[\t-\r]", " ").cast("binary")
    prefix = F.call_function(
        "rpad", F.col("content"), F.lit(_PREFIX_BYTES), F.lit(b"\0")
    )
    tie_breaker = F.lpad(F.hex(F.xxhash64("doc_id", F.spark_partition_id())), 16, "0")
    return (
        texts.select("doc_id", *row_key_columns(), content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "sort_key", F.concat(prefix, F.unhex(F.concat("text_sha256", tie_breaker)))
        )
    )


def _sample_splitters(texts: DataFrame, n_ranges: int) -> list[bytes]:
    """Sample up to ``n_ranges - 1`` ascending range boundaries. They affect load balancing only, not the result."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(texts.count(), 1))
    keys = sorted(
        _normalise_texts(texts.sample(fraction, seed=0))
        .select("sort_key")
        .toArrow()["sort_key"]
        .to_pylist()
    )
    return sorted({keys[i * len(keys) // n_ranges] for i in range(1, n_ranges) if keys})


def _place(key: Column, splitters: list[bytes]) -> Column:
    """Binary-search for a key's ``range``, setting ``may_divide`` if either boundary may split its duplicate group."""
    packed_splitters = F.lit(b"".join(splitters))

    def get_splitter(index: Column, n_bytes: int) -> Column:
        return F.when(
            index.between(1, len(splitters)),
            F.substring(
                packed_splitters, (index - 1) * _SPLITTER_BYTES + 1, F.lit(n_bytes)
            ),
        )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            get_splitter(index + step, _SPLITTER_BYTES) <= key, index + step
        ).otherwise(index)

    def build_result(index: Column) -> Column:
        on_boundary = F.substring(key, 1, _TEXT_KEY_BYTES).isin(
            get_splitter(index, _TEXT_KEY_BYTES),
            get_splitter(index + 1, _TEXT_KEY_BYTES),
        )
        return F.struct(index.alias("range"), on_boundary.alias("may_divide"))

    steps = [1 << power for power in range(len(splitters).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance, build_result)


def _assign_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Number the runs of equal texts in each range. Only the first row of a boundary run retains its text."""
    content_window = Window.partitionBy("range").orderBy(
        "content", F.asc_nulls_last("doc_id"), "text_hash"
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_window = Window.partitionBy("range", "run")
    is_first = ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
    precedence = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "range"
    )
    return (
        partitioned.withColumns(
            {"is_first": is_first, "row_no": F.row_number().over(content_window)}
        )
        .withColumn(
            "content", F.when(F.col("is_first") & F.col("may_divide"), F.col("content"))
        )
        .withColumn("run", F.count_if("is_first").over(cumulative_window))
        .withColumns(
            {
                "run_size": F.count("*").over(run_window),
                "keeper": F.min(precedence).over(run_window),
            }
        )
        .drop("row_no", "may_divide")
    )


def _merge_boundary_runs(with_runs: DataFrame) -> DataFrame:
    """Return the size and representative row of the full duplicate group for each run on a range boundary."""
    boundary_runs = with_runs.filter(F.col("content").isNotNull())
    groups = boundary_runs.groupBy("content").agg(
        F.sum("run_size").alias("group_size"), F.min("keeper").alias("group_keeper")
    )
    return materialize(
        boundary_runs.join(groups.hint("merge"), "content").select(
            "range", "run", "group_size", "group_keeper"
        )
    )
