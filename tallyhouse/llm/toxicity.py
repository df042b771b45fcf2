"""Toxicity scoring with a string-kernel SVM, where a text's score is based on its most toxic sentences.

Labels may apply to sentences or whole documents. Every sentence of a clean text is clean, but only a few
sentences of a toxic text are toxic. Training therefore first finds cues (words and stems that distinguish toxic
texts) and uses the sentences with each text's strongest cues as positive examples. Negative examples are a random
sample plus hard negatives mined in each round. Kernel landmarks are the cue words and similar words from clean
texts. Finally, a logistic calibration fitted on the labelled texts maps a text's sentence margins to its score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import (
    as_list,
    sizes_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    find_run_starts,
)
from tallyhouse.llm.corpus import select_id_and_text, coalesce_text
from tallyhouse.llm.sentences import Sentences
from tallyhouse.llm.string_kernel import KernelMachine, SubsequenceKernel
from tallyhouse.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    split_text_batches,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordering import top_rows_per_group
from tallyhouse.scratch import cached, materialize

THRESHOLD = 0.7

_STEM_LETTERS = range(3, 9)
_CUE_RELIABILITY = 0.7
_MIN_CUE_TEXTS = 2
_MAX_CUES = 50_000
_MAX_TRAINING_TASKS = 32

# Coefficients for the maximum margin, the top-decile mean minus that maximum, and the intercept. Unless labelled
# long texts indicate otherwise, one sentence past the SVM's decision boundary makes a text toxic.
_DEFAULT_CALIBRATION = np.array([4, 0, math.log(THRESHOLD / (1 - THRESHOLD))])
_CALIBRATION_REGULARISATION = 0.5
_CALIBRATION_STEPS = 40


@dataclass(frozen=True)
class TrainingLimits:
    """Limits that bound the training workload regardless of corpus size.

    Training reads the full text of at most ``texts_per_class`` rows per class, sampled by a hash of their ids.
    The SVM is fitted on the driver, on at most ``sentences`` toxic and as many random clean sentences, plus
    ``landmarks`` hard negatives per round. ``cost`` is the SVM's misclassification penalty (C).
    """

    texts_per_class: int = 4000
    sentences: int = 3000
    sentences_per_cue: int = 8
    landmarks: int = 1024
    rounds: int = 2
    cost: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Scores the toxicity of texts from 0 to 1."""

    machine: KernelMachine
    curve: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        has_words, features = _compute_margin_features(self.machine, texts)
        scores = np.zeros(len(texts))
        scores[has_words] = _sigmoid(features @ self.curve)
        return pa.array(scores)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Score each full text independently of other rows. Null texts and texts without words score 0."""
        return make_arrow_udf(spark, self, "double")(F.coalesce(text, F.lit("")))


def is_held_out() -> Column:
    """Return whether a row is in the holdout set: the third of ``doc_id`` values reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train a model on the texts labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    Other labels and null ids are ignored. An id with both labels is toxic, and identical texts are deduplicated.
    If no cue distinguishes toxic texts, such as when a class is missing, the model classifies nothing as toxic.
    """
    with cached(
        _sample_labelled_texts(docs_df, labels_df, limits.texts_per_class)
    ) as sample_df:
        evidence = _learn_cue_scores(sample_df)
        toxic_df = sample_df.filter("is_toxic")
        clean_df = sample_df.filter("NOT is_toxic")
        positives = _select_training_examples(
            toxic_df,
            partial(_score_strongest_cues, evidence),
            limits.sentences_per_cue,
            limits.sentences,
        )
        landmarks = _distinct_words(positives)[: limits.landmarks // 2]
        machine = KernelMachine(
            SubsequenceKernel(landmarks), np.ones(len(landmarks)), -1.0
        )
        examples = [
            positives,
            _select_training_examples(
                clean_df, _sample_word_per_sentence, 1, limits.sentences
            ),
        ]
        for _ in range(limits.rounds if landmarks else 0):
            examples.append(
                _select_training_examples(
                    clean_df, partial(_score_words, machine), 1, limits.landmarks
                )
            )
            hard_negative_words = [
                word for word in _distinct_words(examples[-1]) if word not in landmarks
            ]
            landmarks = (
                landmarks
                + hard_negative_words[: limits.landmarks // 2 // limits.rounds]
            )
            sentences = pa.concat_tables(examples)["sentence"].combine_chunks()
            machine = KernelMachine.fit(
                landmarks,
                sentences,
                np.arange(len(sentences)) < len(positives),
                limits.cost,
            )
        return ToxicityModel(
            machine,
            _fit_calibration(sample_df, machine) if landmarks else _DEFAULT_CALIBRATION,
        )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column. Rows are scored independently, regardless of their id."""
    return docs_df.withColumn("score", model.score(docs_df.sparkSession, F.col("text")))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs_df.filter(
        model.score(docs_df.sparkSession, coalesce_text()) < threshold
    )


def _sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    label = F.col("toxic").cast("int")
    valid_labels_df = labels_df.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.max(label) == 1).alias("is_toxic")
    )

    def sample_per_class(df: DataFrame, key: str) -> DataFrame:
        class_dfs = (
            df.filter(F.col("is_toxic") == is_toxic).select(key, "is_toxic")
            for is_toxic in (True, False)
        )
        return F.broadcast(
            materialize(
                union_all(
                    class_df.orderBy(F.xxhash64(key)).limit(max_per_class)
                    for class_df in class_dfs
                )
            )
        )

    labelled_df = select_id_and_text(docs_df).join(
        sample_per_class(doc_labels_df, "doc_id"), "doc_id"
    )
    texts_df = materialize(
        labelled_df.groupBy("text").agg(F.max("is_toxic").alias("is_toxic"))
    )
    if texts_df.count() > 2 * max_per_class:
        # Ids shared by many texts would push the sample over the limit, so sample the texts as well.
        hashed_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
        texts_df = hashed_df.join(
            sample_per_class(hashed_df, "text_hash"), "text_hash", "left_semi"
        ).drop("text_hash")
    return texts_df.repartition(
        min(docs_df.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS)
    )


def _learn_cue_scores(sample_df: DataFrame) -> dict[str, float]:
    """Map each cue to its evidence: the log-likelihood ratio of it indicating toxicity versus being uninformative."""

    def count_cues(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            counts_by_class = {True: Counter(), False: Counter()}
            extract_cues = cache(_extract_cues)
            for words, is_toxic in zip(
                Sentences.of(batch["text"]).words_by_text(),
                batch["is_toxic"].to_pylist(),
            ):
                counts_by_class[is_toxic].update(set().union(*map(extract_cues, words)))
            for is_toxic, cue_counts in counts_by_class.items():
                cues = pa.array(list(cue_counts), pa.string())
                counts = pa.array(cue_counts.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "cue": cues,
                        "is_toxic": pa.repeat(is_toxic, len(cues)),
                        "n": counts,
                    }
                )

    bytes_by_class = dict(
        sample_df.groupBy("is_toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_class) < 2:
        return {}
    base_rate = bytes_by_class[True] / sum(bytes_by_class.values())
    rate_given_cue = base_rate + _CUE_RELIABILITY * (1 - base_rate)
    log_ratio = F.when(
        F.col("is_toxic"), math.log(rate_given_cue / base_rate)
    ).otherwise(math.log(1 - _CUE_RELIABILITY))
    grouped_counts = map_batches(
        sample_df, count_cues, "cue string, is_toxic boolean, n long"
    ).groupBy("cue")
    scored_df = grouped_counts.agg(
        F.round(F.sum(log_ratio * F.col("n")), 6).alias("evidence"),
        F.sum("n").alias("n"),
    )
    ranked_df = scored_df.filter(
        (F.col("evidence") > 0) & (F.col("n") >= _MIN_CUE_TEXTS)
    ).orderBy(F.desc("evidence"), "cue")
    return dict(
        zip(
            *map(
                as_list,
                ranked_df.limit(_MAX_CUES).select("cue", "evidence").toArrow().columns,
            )
        )
    )


def _extract_cues(word: str) -> list[str]:
    return (
        [word, *[f"{word[:size]}-" for size in _STEM_LETTERS if size < len(word)]]
        if word
        else []
    )


def _score_strongest_cues(
    evidence: Mapping[str, float], sentences: Sentences
) -> np.ndarray:
    """Return each word's evidence, or 0 if below half its text's maximum, as weaker cues merely co-occur."""
    words = sentences.words
    vocab_scores = [
        max([evidence.get(cue, 0.0) for cue in _extract_cues(word)], default=0.0)
        for word in as_list(words.vocabulary)
    ]
    scores = np.array(vocab_scores)[words.codes]
    text_offsets = words.offsets[sentences.offsets]
    return np.where(
        2 * scores
        >= _segment_max(scores, text_offsets)[offsets_to_parent_indices(text_offsets)],
        scores,
        0.0,
    )


def _sample_word_per_sentence(sentences: Sentences) -> np.ndarray:
    """Flag one word per sentence by hash, so the choice does not depend on the sentence's position."""
    hashes = (sentences.words.hashes() >> 12).astype(np.float64)
    offsets = sentences.words.offsets
    return (
        hashes == _segment_max(hashes, offsets)[offsets_to_parent_indices(offsets)]
    ).astype(np.float64)


def _score_words(machine: KernelMachine, sentences: Sentences) -> np.ndarray:
    return machine.word_scores(sentences.words).round(6)


def _select_training_examples(
    texts: DataFrame,
    score_func: Callable[[Sentences], np.ndarray],
    max_per_word: int,
    limit: int,
) -> pa.Table:
    """Return up to ``limit`` rows, each with a positively scored ``word`` and a ``sentence`` that contains it.

    Words receive sentences round-robin, in descending score order. Sentences are sampled by a hash of
    their words, so the result does not depend on how the texts are partitioned.
    """

    def generate_candidates(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            sentences = Sentences.of(batch["text"])
            words = sentences.words
            scores = score_func(sentences)
            sentence_indices = offsets_to_parent_indices(sentences.words.offsets)
            hashes = np.add.reduceat(words.hashes(), words.offsets[:-1]).view(np.int64)[
                sentence_indices
            ]
            selected = _sample_top_occurrences(
                words.codes, scores, hashes, max_per_word, limit
            )
            columns = {
                "word": words.vocabulary.take(words.codes[selected]),
                "interest": scores[selected],
                "lot": hashes[selected],
            }
            yield pa.record_batch(
                columns | {"sentence": sentences.spelled(sentence_indices[selected])}
            )

    candidates_df = map_batches(
        texts,
        generate_candidates,
        "word string, interest double, lot long, sentence array<string>",
    )
    distinct_df = (
        candidates_df.withColumn("sentence", F.sort_array("sentence"))
        .repartition("word")
        .distinct()
    )
    ranked_df = top_rows_per_group(distinct_df, ["word"], ["lot"], max_per_word, "rank")
    return (
        ranked_df.orderBy("rank", F.desc("interest"), "lot", "word")
        .limit(limit)
        .select("word", "sentence")
        .toArrow()
    )


def _sample_top_occurrences(
    codes: np.ndarray,
    scores: np.ndarray,
    hashes: np.ndarray,
    max_per_word: int,
    limit: int,
) -> np.ndarray:
    """Return indices of the ``max_per_word`` lowest-hash occurrences of the top ``limit`` words by positive score."""
    indices = np.flatnonzero(scores > 0)
    indices = indices[np.lexsort((hashes[indices], codes[indices]))]
    indices = indices[find_run_starts(hashes[indices] ^ codes[indices])]
    starts = find_run_starts(codes[indices])
    rank = (
        np.arange(len(indices))
        - starts[offsets_to_parent_indices(np.append(starts, len(indices)))]
    )
    first_indices = indices[starts]
    top_indices = first_indices[
        np.lexsort((hashes[first_indices], -scores[first_indices]))[:limit]
    ]
    return indices[(rank < max_per_word) & np.isin(codes[indices], codes[top_indices])]


def _compute_margin_features(
    machine: KernelMachine, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the texts that contain words, and the calibration features for those texts."""
    sentences = Sentences.of(texts)
    margins = machine.margins(sentences.words)
    sizes = np.diff(sentences.offsets)
    sorted_margins = margins[
        np.lexsort((-margins, offsets_to_parent_indices(sentences.offsets)))
    ]
    starts = sentences.offsets[:-1][sizes > 0]
    decile_sizes = (sizes[sizes > 0] + 9) // 10
    max_margins = sorted_margins[starts]
    decile_sums = np.bincount(
        offsets_to_parent_indices(sizes_to_offsets(decile_sizes)),
        sorted_margins[expand_ranges(starts, decile_sizes)],
    )
    return sizes > 0, np.column_stack(
        [max_margins, decile_sums / decile_sizes - max_margins, np.ones(len(starts))]
    )


def _fit_calibration(sample_df: DataFrame, machine: KernelMachine) -> np.ndarray:
    """Fit a logistic regression on the margin features, regularised towards the default calibration."""

    def compute_features(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            has_words, margins = _compute_margin_features(machine, batch["text"])
            columns = {
                "is_toxic": batch["is_toxic"].filter(has_words),
                "worst": margins[:, 0],
                "tenth": margins[:, 1],
            }
            yield pa.record_batch(columns)

    is_toxic, *margins = (
        map_batches(
            sample_df, compute_features, "is_toxic boolean, worst double, tenth double"
        )
        .toArrow()
        .columns
    )
    features = np.column_stack([*margins, np.ones(len(is_toxic))])
    labels = is_toxic.to_numpy()
    weights = _DEFAULT_CALIBRATION
    for _ in range(_CALIBRATION_STEPS):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _CALIBRATION_REGULARISATION * (
            weights - _DEFAULT_CALIBRATION
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _CALIBRATION_REGULARISATION * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(np.abs(step).max(), 1)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _distinct_words(examples: pa.Table) -> list[str]:
    return list(dict.fromkeys(as_list(examples["word"])))


def _segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or ``-inf`` for an empty segment."""
    maxima = np.full(len(offsets) - 1, -np.inf)
    np.maximum.at(maxima, offsets_to_parent_indices(offsets), values)
    return maxima
