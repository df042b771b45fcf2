"""Parse and validate CSV records against a feed's schema.

An invalid record is assigned the first error type that applies:

1. ``malformed``: broken quoting or the wrong number of fields.
2. ``bad_value``: a non-empty field is not valid for its type.
3. ``null_key``: a key field is null.
4. ``duplicate_key``: another record in the file, with none of the errors above, has the same typed key.

A file is valid when none of its records has an error. A feed's column expressions are cached because
they take many calls to build and are the same for all of its files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import (
    is_invalid,
    split_record,
    cast_field,
    unquote,
)
from tallyhouse.schema import STAGED_FEEDS, STRING, Feed

ERROR_TYPES = ("malformed", "bad_value", "null_key", "duplicate_key")
KEY_COLUMNS = ("key_1", "key_2")


def parse_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the records of a valid file into the feed's typed columns plus ``ingest_date``."""
    return _with_fields(records_df, len(feed.columns)).select(
        *typed_columns(feed), "ingest_date"
    )


@cache
def typed_columns(feed: Feed) -> list[Column]:
    """Return expressions that cast the fields of validated records to the feed's schema."""
    return [
        cast_field(F.col(f"field_{i}"), dtype).alias(name)
        for i, (name, dtype) in enumerate(feed.columns.items())
    ]


def validate_records(records_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate each ``record_text`` independently against the schema of its ``feed``, in one pass over all feeds.

    Adds ``fault`` (one of the first three error types, or null), ``column_name`` (the leftmost failing field),
    ``field_i`` (the text at position i), the arrays ``invalid`` and ``values``, ``key_1`` and ``key_2``.
    Values and keys are cast to their types and back to strings, so ``01`` equals ``1`` and feeds can share columns.
    ``digest`` is a 64-bit hash of the typed row, used to distinguish versions of a key without comparing their text.
    """
    feeds = tuple(feeds)
    fields_df = _with_fields(records_df, get_max_field_count(feeds))
    return fields_df.select("*", *_field_checks(feeds)).select(
        "*", *_record_checks(feeds)
    )


def count_unparseable(records_df: DataFrame, feed: Feed) -> int:
    """Count the records that ``parse_records`` cannot parse correctly."""
    return (
        validate_records(records_df, [feed])
        .filter(F.col("fault").isin("malformed", "bad_value"))
        .count()
    )


def count_errors(validated_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``records_cnt`` and each ``<error_type>_cnt`` per file, as identified by ``group_cols``.

    Only keys are shuffled, and duplicates are pre-aggregated before the shuffle.
    """
    error_expr = "coalesce(fault, if(count > 1, 'duplicate_key', NULL))"
    conditions = {"records": "true"} | {
        name: f"{error_expr} = '{name}'" for name in ERROR_TYPES
    }
    totals = [
        F.expr(f"coalesce(sum(if({cond}, count, 0)), 0) AS {name}_cnt")
        for name, cond in conditions.items()
    ]
    return (
        validated_df.groupBy(*group_cols, "fault", *KEY_COLUMNS)
        .count()
        .groupBy(*group_cols)
        .agg(*totals)
    )


def compute_row_digests(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Project staged rows to a schema shared by all feeds, with keys and ``digest`` matching ``validate_records``."""
    keys = [*(f"cast({name} AS string)" for name in feed.key), "''"]
    values = [
        *feed.columns,
        *["NULL"] * (get_max_field_count(STAGED_FEEDS) - len(feed.columns)),
    ]
    return staged_df.selectExpr(
        f"'{feed.name}' AS feed",
        "ingest_date",
        *[f"{key} AS {name}" for key, name in zip(keys, KEY_COLUMNS, strict=False)],
        f"xxhash64({', '.join(f'xxhash64({value})' for value in values)}) AS digest",
    )


def get_max_field_count(feeds: Sequence[Feed]) -> int:
    """Return the widest feed's column count, which is the number of fields ``validate_records`` outputs."""
    return max(len(feed.columns) for feed in feeds)


def _with_fields(records_df: DataFrame, width: int) -> DataFrame:
    split_col, field_cols = _field_columns(width)
    return records_df.select("*", split_col).select("*", *field_cols)


@cache
def _field_columns(width: int) -> tuple[Column, list[Column]]:
    """Build expressions that split a record and extract its fields.

    The split is wrapped in a generator so Spark does not re-evaluate it in every pushed-down filter.
    """
    split_col = F.explode(F.array(split_record(F.col("record_text")))).alias("fields")
    return split_col, [
        unquote(F.get("fields", i)).alias(f"field_{i}") for i in range(width)
    ]


@cache
def _field_checks(feeds: tuple[Feed, ...]) -> list[Column]:
    """Build the field-level validation columns. Assumes each feed has at most two key fields and they come first.

    The ``transform`` lambda also keeps these checks out of whole-stage codegen, which would fuse the branches
    of all feeds into one method too large for the JVM to JIT-compile and run several times slower.
    """
    invalid_flags, values, hashes = zip(
        *[
            _field_checks_at(position, feeds)
            for position in range(get_max_field_count(feeds))
        ],
        strict=True,
    )
    key_size = _branch_by_feed(feeds, lambda feed: len(feed.key), F.lit)
    return [
        F.array(*invalid_flags).alias("invalid"),
        F.array(*values).alias("values"),
        F.xxhash64(*hashes).alias("digest"),
        F.transform(F.slice("fields", 1, key_size), lambda field: field == "").alias(
            "null_keys"
        ),
        values[0].alias("key_1"),
        F.when(key_size > 1, values[1]).otherwise("").alias("key_2"),
    ]


def _field_checks_at(
    position: int, feeds: Sequence[Feed]
) -> tuple[Column, Column, Column]:
    field = F.col(f"field_{position}")

    def get_field_type(feed: Feed) -> str:
        return (
            list(feed.columns.values())[position]
            if position < len(feed.columns)
            else STRING
        )

    return (
        _branch_by_feed(feeds, get_field_type, lambda dtype: is_invalid(field, dtype)),
        _branch_by_feed(
            feeds, get_field_type, lambda dtype: cast_field(field, dtype).cast(STRING)
        ),
        _branch_by_feed(
            feeds, get_field_type, lambda dtype: F.xxhash64(cast_field(field, dtype))
        ),
    )


@cache
def _record_checks(feeds: tuple[Feed, ...]) -> list[Column]:
    column_names = _branch_by_feed(
        feeds, lambda feed: tuple(feed.columns), lambda columns: F.lit(list(columns))
    )
    is_malformed = ~F.array_size("fields").eqNullSafe(F.array_size(column_names))
    first_invalid = F.array_position("invalid", True)
    first_null_key = F.array_position("null_keys", True)
    error_type = (
        F.when(is_malformed, "malformed")
        .when(first_invalid > 0, "bad_value")
        .when(first_null_key > 0, "null_key")
    )
    error_position = (
        F.when(is_malformed, 0)
        .when(first_invalid > 0, first_invalid)
        .otherwise(first_null_key)
    )
    return [
        error_type.alias("fault"),
        F.get(column_names, error_position.cast("int") - 1).alias("column_name"),
    ]


def _branch_by_feed(
    feeds: Sequence[Feed],
    key_fn: Callable[[Feed], Hashable],
    build_expr: Callable[..., Column],
) -> Column:
    """Build a CASE expression of ``build_expr(key_fn(feed))`` for each row's feed, one branch per distinct key."""
    feed_names_by_key = defaultdict(list)
    for feed in feeds:
        feed_names_by_key[key_fn(feed)].append(feed.name)
    (default_key, _), *branches = feed_names_by_key.items()
    result = build_expr(default_key)
    for key, feed_names in branches:
        result = F.when(F.col("feed").isin(feed_names), build_expr(key)).otherwise(
            result
        )
    return result
