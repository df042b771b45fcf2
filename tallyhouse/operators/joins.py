"""Skew-resistant many-to-one joins, for data where a few hot keys account for most rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frequent import find_frequent_values
from tallyhouse.operators.sizes import fits_broadcast, measure_size
from tallyhouse.scratch import cached
from tallyhouse.session import get_shuffle_partitions

# At most 1 / _MIN_HOT_SHARE keys can be hot. Milder skew is left to adaptive query execution.
_MIN_HOT_SHARE = 0.005
_MIN_HOT_ROWS = 200
_TRACKED_KEYS = 3000
_SALT_BUCKETS_PER_TASK = 8
_MAX_BROADCAST_ROWS = 200_000
_MAX_BROADCAST_BYTES = 16 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per join key, usually one.

    If either side fits the session's broadcast threshold, this is a plain join. Otherwise both are shuffled:
    hot keys, including null, are salted across several tasks and only their lookup rows are replicated.
    ``how`` is left, inner, left_semi or left_anti. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame with some or all of the key columns as ``skew_of`` to use for hot key detection.
    """
    keys = [on] if isinstance(on, str) else list(on)
    skew_source = rows if skew_of is None else skew_of
    if fits_broadcast(lookup_df) or fits_broadcast(skew_source):
        return rows.join(lookup_df, keys, how)
    salting = Salting.detect(
        skew_source, [key for key in keys if key in skew_source.columns]
    )
    return salting.join(salting.spread(rows), lookup_df, keys, how)


def lookup_join_broadcast_if_small(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, but broadcast ``lookup_df`` if its row and byte counts are small. It should be cheap to measure."""
    row_count, byte_count = measure_size(lookup_df)
    if row_count > _MAX_BROADCAST_ROWS or byte_count > _MAX_BROADCAST_BYTES:
        return lookup_join(rows, lookup_df, on, how)
    return rows.join(
        F.broadcast(lookup_df), on if isinstance(on, str) else list(on), how
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the same ``rows`` to successive lookup tables, for iterative algorithms.

    Above the broadcast threshold, ``rows`` is salted, shuffled and sorted once, so each join shuffles only the lookup table.
    """
    if fits_broadcast(rows):
        yield lambda lookup_df: F.broadcast(rows).join(lookup_df, key)
        return
    salting = Salting.detect(rows, [key])
    shuffled = salting.spread(rows).repartition(
        get_shuffle_partitions(rows.sparkSession), key, *salting.columns
    )
    with cached(shuffled.sortWithinPartitions(key, *salting.columns)) as cached_df:
        yield lambda lookup_df: salting.join(
            cached_df.hint("merge"), lookup_df, [key], "inner"
        )


@dataclass(frozen=True)
class Salting:
    """A salting plan that maps the hash of each hot key to its number of salt buckets."""

    keys: Sequence[str]
    pieces_by_hash: Mapping[int, int]

    @classmethod
    def detect(cls, rows: DataFrame, keys: Sequence[str]) -> Salting:
        """Detect hot keys with a fixed-size sketch, in one pass over the key columns and without shuffling rows."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        key_hashes = rows.select(F.xxhash64(*keys).alias("key_hash"))
        key_stats = find_frequent_values(
            key_hashes, "key_hash", round(1 / _MIN_HOT_SHARE), _TRACKED_KEYS
        ).collect()
        row_count, frequent_keys = key_stats[0] if key_stats else (0, [])
        hot_threshold = max(
            _MIN_HOT_ROWS, row_count * _MIN_HOT_SHARE, row_count / num_partitions / 2
        )
        buckets_by_hash = {
            key: math.ceil(_SALT_BUCKETS_PER_TASK * num_partitions * count / row_count)
            for key, count in frequent_keys
            if count >= hot_threshold
        }
        return cls(keys, buckets_by_hash)

    @property
    def columns(self) -> list[str]:
        """The salt columns that ``spread`` adds to the join keys. Empty if there are no hot keys."""
        return ["_salt"] if self.pieces_by_hash else []

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Salts are deterministic across task retries. Hashing the partition ID spreads out exact duplicates.
        """
        if not self.pieces_by_hash:
            return rows
        return rows.withColumn(
            "_salt",
            F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), self._pieces),
        )

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join salted rows to a lookup table, replicating each hot key's lookup rows across its salt buckets."""
        if self.pieces_by_hash:
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self._pieces - 1))
            )
        return salted_df.join(lookup_df, [*keys, *self.columns], how).drop("_salt")

    @cached_property
    def _pieces(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.pieces_by_hash.items()
        )
        return F.coalesce(
            F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*self.keys)),
            F.lit(1),
        )
