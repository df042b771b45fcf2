"""Split CSV files into records in parallel, with support for line breaks inside quoted fields.

Spark's multi-line CSV mode reads each file in a single task. Here, all tasks read physical lines instead. Each
file block is evaluated for both possible start states, inside and outside a quoted field, and one summary row
per block is used to propagate the actual state from block to block.

A quote opens a field only at the start of that field. A record spans a line break only if the following lines
close it properly; otherwise its lines stay separate and are malformed. An unmatched quote therefore corrupts
only one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import FIELD_PATTERN, QUOTED_TEXT_PATTERN
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.joins import lookup_join_broadcast_if_small
from tallyhouse.operators.ordering import row_index_in_partition
from tallyhouse.scratch import materialize
from tallyhouse.sources.filesystem import Folder

_OPENS_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)
_CONTINUES_QUOTE_PATTERN = rf'\A(?:(?:{FIELD_PATTERN}),)*+"{QUOTED_TEXT_PATTERN}\z'
_CLOSES_QUOTE_PATTERN = rf"\A(?:(?:{FIELD_PATTERN}),)*+(?:{FIELD_PATTERN})\r?\z"

_BLOCK_KEY = ["part", "block"]


def read_csv_records(file: Folder) -> tuple[str, DataFrame]:
    """Return the header and ``record_text`` rows, without LF or CRLF, of a file or part files with a header each."""
    lines = _read_lines(file)
    header = lines.filter("is_header").first()
    text = F.col("value")
    lines = lines.filter(~F.col("is_header"))
    if not lines.filter(
        text.contains('"') & text.rlike(_OPENS_QUOTE_PATTERN)
    ).isEmpty():
        lines = _merge_multiline_records(
            materialize(lines) if file.is_file() else lines
        )
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return header.value.removesuffix("\r") if header else "", lines.select(
        stripped_text.alias("record_text")
    )


def _read_lines(file: Folder) -> DataFrame:
    """Read the physical lines with their positions and an ``is_header`` flag."""
    lines = file.spark.read.text(file.path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        row_index_in_partition().alias("place"),
        "value",
    )
    if file.is_file():
        return lines.withColumn(
            "is_header", (F.col("block") == 0) & (F.col("place") == 0)
        )
    # Materialize to keep row indexes stable: a task may read several part files, and different ones in each job.
    lines = materialize(lines)
    headers = (
        lines.filter(F.col("block") == 0)
        .groupBy(*_BLOCK_KEY)
        .agg(F.min("place").alias("place"))
    )
    flagged_lines = lookup_join_broadcast_if_small(
        lines,
        materialize(headers.withColumn("is_header", F.lit(True))),
        [*_BLOCK_KEY, "place"],
    )
    return flagged_lines.fillna(False, "is_header")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge physical lines into one ``value`` per record. Only the lines of multi-line records are regrouped."""
    quoted_lines = materialize(_classify_quoted_lines(lines))
    block_states = _compute_block_start_states(lines, quoted_lines)

    def add_line_numbers(df: DataFrame) -> DataFrame:
        return lookup_join_broadcast_if_small(df, block_states, _BLOCK_KEY).withColumn(
            "line_no", F.col("place") + F.col("shift")
        )

    state = F.when(F.col("is_open"), F.col("if_open")).otherwise(F.col("if_closed"))
    start = F.max(F.when(state["starts"], F.col("line_no"))).over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    )
    spans = (
        add_line_numbers(quoted_lines)
        .withColumn("first", F.coalesce(start, "open_since"))
        .filter(state["ends"])
    )
    span_lines = materialize(
        spans.select(
            "first", F.explode(F.sequence("first", "line_no")).alias("line_no")
        )
    )
    joined_df = lookup_join_broadcast_if_small(
        add_line_numbers(lines).select("line_no", "value"), span_lines, "line_no"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))
    merged_records = (
        joined_df.dropna()
        .groupBy("first")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
    )
    return (
        joined_df.filter(F.isnull("first"))
        .select("value")
        .union(merged_records.select("value"))
    )


def _classify_quoted_lines(lines: DataFrame) -> DataFrame:
    """Classify each line containing a quote for both block start states: outside and inside a quoted field.

    A line preserves the quote state, toggles it, or resets it to a fixed value. The state after a line is
    therefore that of the last reset (or the block's start state), inverted once for each toggle since then.
    """
    text = F.col("value")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    prefixed_text = F.concat(F.lit('"'), text)
    quote_flags = {
        "opens": text.rlike(_OPENS_QUOTE_PATTERN),
        "stays": prefixed_text.rlike(_CONTINUES_QUOTE_PATTERN),
        "closes": prefixed_text.rlike(_CLOSES_QUOTE_PATTERN),
    }
    opens, continues, closes, toggle_parity = map(F.col, [*quote_flags, "turned"])
    open_from_inside = continues | (opens & ~closes)
    toggles = opens & ~open_from_inside
    resets = opens == open_from_inside
    line_states = (
        lines.filter(text.contains('"'))
        .withColumns(quote_flags)
        .withColumn("turned", F.count_if(toggles).over(block_window) % 2 == 1)
        .withColumn(
            "settled",
            F.last(F.when(resets, opens != toggle_parity), True).over(block_window),
        )
        .withColumn("settled_before", F.lag("settled").over(block_window))
    )

    def classify(block_starts_open: bool) -> Column:
        was_open = F.coalesce("settled_before", F.lit(block_starts_open)) != (
            toggle_parity != toggles
        )
        is_open = F.coalesce("settled", F.lit(block_starts_open)) != toggle_parity
        starts_record = opens & ~(was_open & (continues | closes))
        return F.struct(
            starts_record.alias("starts"),
            (was_open & closes).alias("ends"),
            is_open.alias("is_open"),
        )

    return line_states.select(
        *_BLOCK_KEY,
        "place",
        classify(False).alias("if_closed"),
        classify(True).alias("if_open"),
    )


def _compute_block_start_states(lines: DataFrame, quoted_lines: DataFrame) -> DataFrame:
    """Return each block's line number offset, whether it starts mid-record, and that record's first line number."""
    end_state_exprs = [
        F.struct(
            F.max_by(state["is_open"], "place"),
            F.max(F.when(state["starts"], F.col("place"))),
        )
        for state in map(F.col, ["if_closed", "if_open"])
    ]
    end_states = {
        (part, block): states
        for part, block, *states in quoted_lines.groupBy(*_BLOCK_KEY)
        .agg(*end_state_exprs)
        .collect()
    }
    start_states = []
    line_no = 0
    is_open = False
    record_start = None
    for part, block, first_index, line_count in sorted(
        lines.groupBy(*_BLOCK_KEY).agg(F.min("place"), F.count("*")).collect()
    ):
        offset = line_no - first_index
        is_open = is_open and start_states[-1][0] == part
        start_states.append((part, block, offset, is_open, record_start))
        if (part, block) in end_states:
            is_open, last_start = end_states[part, block][is_open]
            record_start = record_start if last_start is None else last_start + offset
        line_no += line_count
    ddl = "part string, block bigint, shift bigint, is_open boolean, open_since bigint"
    return create_local_dataframe(lines.sparkSession, start_states, ddl)
