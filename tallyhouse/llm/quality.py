"""Quality rules: how far a document's characters and common words lie from those of its language.

Built-in functions only. Each document is measured inside its own row, in time close to linear in its length,
so no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_sum, let
from tallyhouse.llm.corpus import unpack_row_struct, coalesce_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_rows_per_group
from tallyhouse.scratch import materialize

SYMBOLS = "[#*$%&|<>]"

# The bins of the character histogram: small and caseless letters, white space, the punctuation of plain
# prose, capitals, digits and symbols. A last bin takes all other characters.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"\s",
    r"[.,;:'\"()\-。、，]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    SYMBOLS,
)

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """When a document fails.

    The base rules ask for ``min_words`` and at most ``max_repeat_percent`` of words in repeated windows. The
    two distances are limits for a very long text; a shorter one is also allowed ``chance_factor`` times the
    divergence that sampling alone gives at its length. A histogram of fewer than ``min_characters`` or
    ``min_letter_words`` is not judged, nor is a language with fewer than ``min_reference_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.19
    max_word_distance: float = 0.2
    chance_factor: float = 1.5
    min_characters: int = 200
    min_letter_words: int = 40
    min_reference_words: int = 2000


def build_language_references(docs: DataFrame, n_common_words: int = 16) -> DataFrame:
    """Per ``lang``, over all its documents: ``character_shares``, the ``common_words`` and their ``word_counts``.

    A character share is the median of the documents' own, per thousand, so that junk among them hardly moves
    it. Words are lower-cased runs of letters, and ties go to the first in byte order. The last word count is
    that of all other words. A null language is the language ``""``.
    """
    texts = docs.select(coalesce_text("lang").alias("lang"), "text").filter(
        F.col("text") != ""
    )
    occurrences = texts.select(
        "lang", F.explode(_extract_words(F.col("text"))).alias("word")
    )
    counted = materialize(occurrences.groupBy("lang", "word").count())
    commonest = top_rows_per_group(
        counted, ["lang"], [F.desc("count"), "word"], n_common_words, "rank"
    )
    ranked = commonest.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
    )
    totals = counted.groupBy("lang").agg(F.sum("count").alias("total"))
    word_counts = F.array_append(
        "top.count", F.col("total") - array_sum(F.col("top.count"))
    )
    words = ranked.join(totals, "lang").select(
        "lang",
        F.col("top.word").alias("common_words"),
        word_counts.alias("word_counts"),
    )
    return materialize(_median_character_shares(texts).join(words, "lang", "left"))


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each row's measures and verdict. ``references`` default to those of ``docs``, which need a ``lang``.

    Words are runs of anything but ASCII white space. The measures are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
    in a three-word window that occurs more than once). ``character_distance`` and ``word_distance`` are
    Jensen-Shannon distances from 0 to 1, or null where a guard of ``limits`` applies or the language has no
    reference. A row is ``kept`` unless ``base_failed`` or a distance is too large.

    Rows are judged one by one, whatever their id. An empty text measures 0 throughout and fails the base rules.
    """
    references = build_language_references(docs) if references is None else references
    trusted = references.filter(
        array_sum(F.col("word_counts")) >= limits.min_reference_words
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        coalesce_text("lang").alias("lang"),
        coalesce_text().alias("text"),
    )
    text = F.col("text")
    characters = _compare_to_reference(
        _character_histogram(text), F.col("character_shares"), limits.min_characters
    )
    words = _compare_to_reference(
        _word_histogram(text, F.col("common_words")),
        F.col("word_counts"),
        limits.min_letter_words,
    )
    measures = F.struct(
        _base_metrics(text).alias("base"),
        characters.alias("characters"),
        words.alias("words"),
    )
    # A generator keeps a later filter on the verdict from computing the measures once per mention.
    measured = lookup_join(rows, trusted, "lang").select(
        "row", F.inline(F.array(measures))
    )

    def too_far(comparison: Column, distance: float) -> Column:
        allowed = distance**2 + limits.chance_factor * comparison["by_chance"]
        return F.coalesce(comparison["divergence"] > allowed, F.lit(False))

    base = F.col("base")
    base_failed = (base["n_words"] < limits.min_words) | (
        100 * base["n_repeat_words"] > limits.max_repeat_percent * base["n_words"]
    )
    diverges = too_far(F.col("characters"), limits.max_character_distance) | too_far(
        F.col("words"), limits.max_word_distance
    )
    added = {name: base[name] for name in measured.schema["base"].dataType.names} | {
        "character_distance": F.sqrt("characters.divergence"),
        "word_distance": F.sqrt("words.divergence"),
        "base_failed": base_failed,
        "kept": ~base_failed & ~diverges,
    }
    return unpack_row_struct(measured, added)


def jensen_shannon_divergence(counts: Column, other_counts: Column) -> Column:
    """The Jensen-Shannon divergence of two histograms in bits, which is the square of their distance."""

    def shares(histogram: Column) -> Column:
        return let(
            array_sum(histogram),
            lambda total: F.transform(histogram, lambda cnt: F.try_divide(cnt, total)),
        )

    def half(share: Column, other: Column) -> Column:
        return F.when(share == 0, 0.0).otherwise(
            share * F.log2(2 * share / (share + other)) / 2
        )

    terms = F.zip_with(
        shares(counts), shares(other_counts), lambda p, q: half(p, q) + half(q, p)
    )
    return F.abs(array_sum(terms, "double"))


def _median_character_shares(texts: DataFrame) -> DataFrame:
    """Documents are counted by rounded share first, so a window sees at most 1001 rows."""
    binned = texts.select(
        "lang",
        F.length("text").alias("size"),
        F.posexplode(_character_histogram(F.col("text"))),
    )
    share = F.round(1000.0 * F.col("col") / F.col("size")).cast("long")
    counted = binned.groupBy("lang", "pos", share.alias("share")).count()
    one_bin = Window.partitionBy("lang", "pos")
    is_past_half = 2 * F.sum("count").over(one_bin.orderBy("share")) >= F.sum(
        "count"
    ).over(one_bin)
    upper_half = counted.withColumn("is_past_half", is_past_half).filter("is_past_half")
    medians = upper_half.groupBy("lang", "pos").agg(F.min("share").alias("share"))
    in_order = F.sort_array(F.collect_list(F.struct("pos", "share")))
    return medians.groupBy("lang").agg(in_order["share"].alias("character_shares"))


def _compare_to_reference(
    histogram: Column, reference: Column, min_size: int
) -> Column:
    """The ``divergence``, and what a sample of this size from the reference itself would show ``by_chance``."""

    def compared(counts: Column) -> Column:
        size = array_sum(counts)
        by_chance = (F.size(counts) - 1) / (8 * math.log(2) * size)
        comparison = F.struct(
            jensen_shannon_divergence(counts, reference).alias("divergence"),
            by_chance.alias("by_chance"),
        )
        return F.when(size >= max(min_size, 1), comparison)

    return let(histogram, compared)


def _character_histogram(text: Column) -> Column:
    """Most of a text is long runs of a to z and spaces. Those are counted by size, and only the rest is classified."""

    def with_plain_ones(rest: Column) -> Column:
        n_plain = F.octet_length(text) - F.octet_length(rest)
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        plain = let(n_spaces, lambda spaces: F.array(n_plain - spaces, spaces))
        return F.zip_with(
            _class_counts(rest, CHARACTER_CLASSES),
            plain,
            lambda cnt, more: cnt + F.zeroifnull(more),
        )

    return let(F.regexp_replace(text, "[a-z ]+", ""), with_plain_ones)


def _class_counts(text: Column, classes: Sequence[str]) -> Column:
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"{classes[0]}+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)), _class_counts(rest, classes[1:])
        ),
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def _word_histogram(text: Column, common_words: Column) -> Column:
    def histogram(places: Column) -> Column:
        def counts(hits: Column) -> Column:
            each = F.transform(
                common_words,
                lambda _, no: F.size(hits) - F.size(F.array_remove(hits, no + 1)),
            )
            return F.array_append(each, F.size(places) - F.size(hits))

        return let(F.array_remove(places, 0), counts)

    return let(
        F.transform(
            _extract_words(text), lambda word: F.array_position(common_words, word)
        ),
        histogram,
    )


def _base_metrics(text: Column) -> Column:
    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def measures(words: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": let(
                filled_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _words_in_repeated_windows(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in named.items()]
        )

    return let(
        F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), ""),
        measures,
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Sorting numbers that hold a window's hash and start finds the suspects; only those are sorted as words."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_WINDOW_WORDS)]

    def covered(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda at, no: F.least(
                    at - F.get(starts, no - 1), F.lit(_WINDOW_WORDS)
                ),
            )
        )

    every_start = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    hashed = F.transform(
        every_start, lambda at: F.shiftleft(F.hash(*window(at)).cast("long"), 32) + at
    )
    suspects = _filter_duplicate_entries(
        hashed, lambda number: F.shiftright(number, 32)
    )
    starts = F.transform(
        suspects, lambda number: number.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    spelled = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    return let(
        F.sort_array(
            _filter_duplicate_entries(spelled, lambda entry: entry["words"])["start"]
        ),
        covered,
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries that share their key with another. They must sort by that key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, no: key(entry).isin(
                key(F.get(ordered, no - 1)), key(F.get(ordered, no + 1))
            ),
        )

    return let(F.sort_array(entries), beside_an_equal)
