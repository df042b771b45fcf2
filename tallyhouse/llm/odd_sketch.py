"""MinHash signatures over word shingles, split into LSH bands and compressed into an odd sketch.

See Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches" (2014). Each
MinHash sample flips one bit of a bitmap. Samples shared by two texts cancel in the XOR of their bitmaps, so
the Hamming distance estimates how many differ, using an eighth of the space of the raw samples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.buffers import to_binary_array
from tallyhouse.llm.words import EncodedWords

N_SAMPLES = 512
SKETCH_BITS = 2048
SIGNATURE_SCHEMA = (
    "n_shingles long, set_digest binary, bands array<long>, sketch binary"
)

_MAX_BANDS = 48
_SHINGLES_PER_STEP = 128
_SAFETY_DEVIATIONS = 5.5


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least ``percent`` between sets of ``words``-word shingles.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words forms a single
    shingle. ``miss_chance`` bounds the probability that a pair exactly at the threshold shares no LSH band.
    """

    percent: int = 80
    words: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or self.words < 1:
            raise ValueError(
                "odd sketches need a similarity of 50 to 100 percent, on shingles of at least one word"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and samples per band, using the longest (most selective) bands ``miss_chance`` allows."""

        def count_required_bands(band_size: int) -> int:
            band_miss_probability = max(
                1 - (self.percent / 100) ** band_size, self.miss_chance
            )
            return math.ceil(
                math.log(self.miss_chance) / math.log(band_miss_probability)
            )

        band_size = max(
            (
                n
                for n in range(1, 33)
                if count_required_bands(n) <= min(_MAX_BANDS, N_SAMPLES // n)
            ),
            default=1,
        )
        return count_required_bands(band_size), band_size

    @cached_property
    def max_differing_bits(self) -> int:
        """The Hamming distance above which two sketches are very unlikely to come from matching texts."""
        threshold = self.percent / 100
        expected_flips = 2 * N_SAMPLES * (1 - threshold)
        flips_variance = 4 * N_SAMPLES * threshold * (1 - threshold)
        parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
        variance = flips_variance * parity_bias**2 + 2 * expected_flips**2 / SKETCH_BITS
        return math.ceil(
            SKETCH_BITS / 2 * (1 - parity_bias)
            + _SAFETY_DEVIATIONS * math.sqrt(variance)
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``SIGNATURE_SCHEMA`` fields for each text. Identical shingle sets share a ``set_digest``."""
        shingle_sets = self._shingle_hashes(texts)
        samples = _splitmix64(
            np.array(
                [_compute_minhashes(shingles) for shingles in shingle_sets], np.uint64
            )
            << 32
            | _SAMPLE_NUMBERS
        )
        n_bands, band_size = self.banding
        bands = (
            samples[:, : n_bands * band_size]
            .reshape(-1, band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        row_offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "bands": pa.ListArray.from_arrays(row_offsets * n_bands, bands),
            "sketch": to_binary_array(
                np.concatenate(
                    [_build_odd_sketch(text_samples) for text_samples in samples]
                ),
                row_offsets * (SKETCH_BITS // 8),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full, unhashed shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(min(self.words, len(words))))),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold. An empty set never matches."""
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )

    def _shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        words = EncodedWords.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        weights = _splitmix64(np.arange(1, self.words + 1, dtype=np.uint64)) | 1
        padded = np.append(hashes, np.zeros(self.words, np.uint64))
        shingles = _splitmix64(
            sum(padded[i : i + len(hashes)] * weights[i] for i in range(self.words))
        )

        def get_distinct_hashes(start: int, end: int) -> np.ndarray:
            if 0 < end - start < self.words:
                return _splitmix64(
                    (hashes[start:end] * weights[: end - start]).sum(keepdims=True)
                )
            sorted_hashes = np.sort(shingles[start : max(end - self.words + 1, start)])
            return np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )

        return [
            get_distinct_hashes(start, end)
            for start, end in pairwise(words.offsets.tolist())
        ]


def hamming_distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each of ``other_sketches``."""
    return np.bitwise_count(sketch ^ other_sketches).sum(axis=-1, dtype=np.int64)


def estimate_jaccard(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between sketches."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(parity_bias), 0)


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    """Compute the minimum hash under each of ``N_SAMPLES`` permutations, in chunks that fit the CPU cache."""
    values = (shingles | 1).astype(np.uint32)[:, None]
    minhashes = np.full(N_SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_STEP):
        np.minimum(
            minhashes,
            (values[start : start + _SHINGLES_PER_STEP] * _PERMUTATIONS).min(axis=0),
            out=minhashes,
        )
    return minhashes


def _build_odd_sketch(samples: np.ndarray) -> np.ndarray:
    return np.packbits(
        np.bincount(
            (samples % SKETCH_BITS).view(np.int64), minlength=SKETCH_BITS
        ).astype(np.uint8)
        & 1
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


_SAMPLE_NUMBERS = np.arange(1, N_SAMPLES + 1, dtype=np.uint64)
_PERMUTATIONS = (_splitmix64(_SAMPLE_NUMBERS) | 1).astype(np.uint32)
