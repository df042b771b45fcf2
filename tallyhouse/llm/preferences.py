"""Preference examples: a shared prompt with a chosen and a rejected completion, by built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import coalesce_text
from tallyhouse.operators.joins import lookup_join, lookup_join_broadcast_if_small
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.scratch import materialize

SIDES = ("chosen", "rejected")
TURNS_PER_ROW = 1024
UNKNOWN_ROLE = "unknown"

_TURN_ORDER = ["lacks_number", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, by default as ChatML, and whose turns a model learns to write."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        return F.array_join(F.transform(turns, lambda turn: self._written(turn)), "")

    def loss_spans(self, turns: Column) -> Column:
        """The character ranges of ``render(turns)`` that count for the loss: a trained turn's text and its end mark."""

        def advance(ends: Column, turn: Column) -> Column:
            return F.array_append(
                ends, F.element_at(ends, -1) + F.length(self._written(turn))
            )

        def span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.between_turns)
            start = end - len(self.end_of_turn) - F.length(turn["text"])
            return F.when(
                turn["role"] == self.trained_role,
                F.struct(start.alias("start"), end.alias("end")),
            )

        ends = F.slice(F.aggregate(turns, F.array(F.lit(0)), advance), 2, F.size(turns))
        return F.array_compact(F.zip_with(turns, ends, span))

    def _written(self, turn: Column) -> Column:
        closing = F.lit(self.end_of_turn + self.between_turns)
        return F.concat(
            F.lit(self.before_role),
            turn["role"],
            F.lit(self.after_role),
            turn["text"],
            closing,
        )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """One example per pair, from rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    The longest run of leading turns with the same role and text on both sides is the ``prompt``, which has no
    loss. The rest of each side is its completion, ``chosen`` or ``rejected``, with ``*_loss_spans`` as its mask.
    An example ``is_usable`` if both have something to learn; equal sides and a missing side have not.

    Turns are ordered by number, null last, and then by role and text. A repeated row is a repeated turn, a null
    role is ``UNKNOWN_ROLE`` and a null text is empty. A row without a pair id or one of the two sides is in no
    pair. A pair with over ``turns_per_row`` turns on a side comes as several rows, numbered by ``part``, whose
    texts join up to the whole ones; their counts, spans and ``is_usable`` refer to the row.
    """
    rows = turns.filter(
        F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)
    ).select(
        "pair_id",
        "side",
        F.isnull("turn").alias("lacks_number"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        coalesce_text().alias("text"),
    )
    longer_side = F.greatest(*[F.count_if(F.col("side") == side) for side in SIDES])
    sizes = rows.groupBy("pair_id").agg(longer_side.alias("size"))
    long_pairs = materialize(
        sizes.filter(F.col("size") > turns_per_row).select("pair_id")
    )
    parts = _align_turns(
        lookup_join_broadcast_if_small(
            rows, long_pairs, "pair_id", "left_anti"
        ).withColumn("part", F.lit(0))
    )
    if not long_pairs.isEmpty():
        long_rows = lookup_join_broadcast_if_small(
            rows, long_pairs, "pair_id", "left_semi"
        )
        parts = parts.unionByName(_align_turns_chunked(long_rows, turns_per_row))

    n_shared = F.col("n_shared")
    completions = {side: F.slice(side, n_shared + 1, F.size(side)) for side in SIDES}
    examples = parts.select(
        "pair_id",
        "part",
        n_shared.alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
        *[template.render(rest).alias(side) for side, rest in completions.items()],
        *[
            template.loss_spans(rest).alias(f"{side}_loss_spans")
            for side, rest in completions.items()
        ],
    )
    return examples.withColumn(
        "is_usable", F.least(*[F.size(f"{side}_loss_spans") for side in SIDES]) > 0
    )


def _align_turns(rows: DataFrame) -> DataFrame:
    """Per pair and part: each side's turns in order, and as ``n_shared`` how many leading ones are equal."""

    def turns_of(side: str) -> Column:
        ordered = F.sort_array(
            F.collect_list(F.when(F.col("side") == side, F.struct(*_TURN_ORDER)))
        )
        return F.transform(
            ordered,
            lambda turn: F.struct(
                turn["role"].alias("role"), turn["text"].alias("text")
            ),
        )

    gathered = rows.groupBy("pair_id", "part").agg(
        *[turns_of(side).alias(side) for side in SIDES]
    )
    agreement = F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    return gathered.withColumn(
        "n_shared",
        (F.array_position(F.array_append(agreement, False), False) - 1).cast("int"),
    )


def _align_turns_chunked(rows: DataFrame, turns_per_row: int) -> DataFrame:
    """``_side_by_side`` for pairs of any length. Nothing is shared after the first part that differs."""
    placed = with_global_row_number(rows, ["pair_id", "side", *_TURN_ORDER], "position")
    origins = placed.groupBy("pair_id", "side").agg(F.min("position").alias("origin"))
    part = F.floor((F.col("position") - F.col("origin")) / turns_per_row).cast("int")
    parts = materialize(
        _align_turns(
            lookup_join(placed, origins, ["pair_id", "side"]).withColumn("part", part)
        )
    )
    differing = parts.filter(F.col("n_shared") < F.greatest(*map(F.size, SIDES)))
    partings = differing.groupBy("pair_id").agg(F.min("part").alias("parting"))
    n_shared = F.when(F.col("part") > F.col("parting"), 0).otherwise(F.col("n_shared"))
    return (
        lookup_join(parts, partings, "pair_id")
        .withColumn("n_shared", n_shared)
        .drop("parting")
    )
