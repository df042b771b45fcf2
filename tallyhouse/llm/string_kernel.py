"""A support vector machine (SVM) for sentences, using a word-level string subsequence kernel.

Word similarity is based on shared three-character subsequences, with a decay applied for each skipped character
(Lodhi et al., "Text classification using string kernels", 2002). Sentence similarity is the sum over all word
pairs. The Nystroem approximation (Williams and Seeger, 2001) projects the kernel onto a few landmark words. This
makes the SVM linear, so a sentence's margin is a sum of word scores, each of which is computed only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.buffers import (
    as_list,
    sizes_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    find_run_starts,
)
from tallyhouse.llm.words import WordCache, EncodedWords

GAP_DECAY = 0.7
MAX_SKIPPED = 2
DEGREE = 2

# Offsets of a subsequence's second and third characters relative to its first.
_GAP_PATTERNS = np.array(list(combinations(range(1, MAX_SKIPPED + 3), 2)))
_WORD_BOUNDARY = " "
_WORDS_PER_STEP = 256
_SENTENCES_PER_STEP = 1000
_NEWTON_STEPS = 30


class SubsequenceKernel:
    """Computes the similarity, from 0 to 1, between input words and each of the ``landmarks``."""

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = list(landmarks)
        subsequences, codes, word_indices, weights = _vectorise_subsequences(
            self.landmarks
        )
        order = np.argsort(subsequences[codes], kind="stable")
        self._keys = subsequences[codes][order]
        self._landmark = word_indices[order]
        self._weight = weights[order]

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate(
            [np.empty((0, len(self.landmarks))), *self.in_steps(words)],
            dtype=np.float32,
        )

    def in_steps(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield kernel matrix rows in batches, matching each subsequence only against landmarks that contain it."""
        for batch_start in range(0, len(words), _WORDS_PER_STEP):
            batch = words[batch_start : batch_start + _WORDS_PER_STEP]
            subsequences, codes, word_indices, weights = _vectorise_subsequences(batch)
            starts, ends = (
                np.searchsorted(self._keys, subsequences, side)[codes]
                for side in ("left", "right")
            )
            matches = expand_ranges(starts, ends - starts)
            flat_indices = (
                np.repeat(word_indices * len(self.landmarks), ends - starts)
                + self._landmark[matches]
            )
            products = np.repeat(weights, ends - starts) * self._weight[matches]
            yield np.bincount(
                flat_indices, products, len(batch) * len(self.landmarks)
            ).reshape(len(batch), -1) ** DEGREE


class KernelMachine:
    """An SVM that scores words using landmark ``weights``, and sentences as ``bias`` plus their word scores."""

    def __init__(
        self, kernel: SubsequenceKernel, weights: np.ndarray, bias: float
    ) -> None:
        self.kernel = kernel
        self.weights = weights
        self.bias = bias
        self._memo = WordCache(self._score)

    @classmethod
    def fit(
        cls,
        landmarks: Sequence[str],
        sentences: pa.Array,
        is_positive: np.ndarray,
        cost: float,
    ) -> KernelMachine:
        """Fit on labelled word lists by minimising ``cost`` times the squared hinge loss, plus an L2 penalty."""
        kernel = SubsequenceKernel(landmarks)
        eigvals, eigvecs = np.linalg.eigh(kernel(kernel.landmarks).astype(np.float64))
        whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)
        features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
        for batch_start in range(0, len(sentences), _SENTENCES_PER_STEP):
            batch_slice = slice(batch_start, batch_start + _SENTENCES_PER_STEP)
            features[batch_slice, :-1] = (
                _compute_sentence_features(kernel, sentences[batch_slice]) @ whitening
            )
        solution = _fit_primal_svm(
            features, np.where(is_positive, 1, -1).astype(np.float32), cost
        )
        return cls(
            kernel, (whitening @ solution[:-1]).astype(np.float64), float(solution[-1])
        )

    def word_scores(self, words: EncodedWords) -> np.ndarray:
        """Return each word occurrence's contribution to its sentence's margin."""
        return np.array(self._memo(as_list(words.vocabulary)), np.float64)[words.codes]

    def margins(self, sentences: EncodedWords) -> np.ndarray:
        """Return each sentence's margin: roughly >= 1 for the positive class and <= -1 for the negative class."""
        return self.bias + np.bincount(
            offsets_to_parent_indices(sentences.offsets), self.word_scores(sentences)
        )

    def _score(self, words: list[str]) -> list[float]:
        return [
            score
            for rows in self.kernel.in_steps(words)
            for score in (rows @ self.weights).tolist()
        ]


def _vectorise_subsequences(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors for words: distinct subsequences, then each entry's code, word index and weight."""
    padded = (
        "".join(f"{_WORD_BOUNDARY}{word}{_WORD_BOUNDARY}" for word in words)
        + _WORD_BOUNDARY * _GAP_PATTERNS.max()
    )
    chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
    offsets = sizes_to_offsets([len(word) + 2 for word in words])
    word_indices = offsets_to_parent_indices(offsets)
    positions, patterns = np.nonzero(
        _GAP_PATTERNS[:, 1]
        < (offsets[word_indices + 1] - np.arange(len(word_indices)))[:, None]
    )
    second, third = _GAP_PATTERNS.T[:, patterns]
    encoded = pa.array(
        chars[positions] << 42
        | chars[positions + second] << 21
        | chars[positions + third]
    ).dictionary_encode()
    packed = np.sort(
        (word_indices[positions] << 28 | encoded.indices.to_numpy()) << 4 | third - 2
    )
    starts = find_run_starts(packed >> 4)
    weights = np.add.reduceat((GAP_DECAY ** np.arange(16))[packed & 15], starts)
    word_indices = packed[starts] >> 32
    codes = packed[starts] >> 4 & 0xFFFFFFF
    return (
        encoded.dictionary.to_numpy(),
        codes,
        word_indices,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )


def _compute_sentence_features(
    kernel: SubsequenceKernel, sentences: pa.Array
) -> np.ndarray:
    encoded = sentences.flatten().dictionary_encode()
    offsets = sentences.offsets.to_numpy()
    word_features = kernel(as_list(encoded.dictionary))
    codes = encoded.indices.to_numpy()
    return np.array(
        [
            word_features[word_codes].sum(axis=0)
            for word_codes in np.split(codes, offsets[1:-1] - offsets[0])
        ]
    )


def _fit_primal_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Solve the primal SVM with Newton's method, repeating least squares on margin violators until convergence."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(1 - labels * (features @ weights), 0)).sum()
        )

    solution = np.zeros(features.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        is_active = labels * (features @ solution) < 1
        active_rows = features if is_active.all() else features[is_active]
        optimum = np.linalg.solve(
            active_rows.T @ active_rows + np.eye(len(solution)) / cost,
            active_rows.T @ labels[is_active],
        )
        step = (optimum - solution).astype(np.float32)
        candidate = min(
            (solution + step / 2**halvings for halvings in range(4)), key=objective
        )
        if objective(candidate) > 0.995 * objective(solution):
            return min(candidate, solution, key=objective)
        solution = candidate
    return solution
