"""Naive reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm.tokens import read_tokenizer
from tests.llm.corpora import Row

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(path))


def encode_text(text: str | None, path: str | None = None) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def min_doc_id(doc_ids: Sequence[int | None]) -> int | None:
    return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)


def find_repeated_ranges(
    rows: Sequence[Row], length: int = 50
) -> list[list[tuple[int, int]]]:
    """Return each row's maximal byte ranges covered by ``length``-byte substrings shared with a lower-ID document."""
    contents = [
        (text or "").encode() if doc_id is not None else b"" for doc_id, text in rows
    ]
    min_doc_ids = {}
    for (doc_id, _), content in zip(rows, contents):
        for pos in range(len(content) - length + 1):
            min_doc_ids[content[pos : pos + length]] = min(
                doc_id, min_doc_ids.get(content[pos : pos + length], doc_id)
            )
    ranges_per_row = []
    for (doc_id, _), content in zip(rows, contents):
        repeat_mask = bytearray(len(content))
        for pos in range(len(content) - length + 1):
            if min_doc_ids[content[pos : pos + length]] < doc_id:
                repeat_mask[pos : pos + length] = b"x" * length
        ranges_per_row.append(
            [match.span() for match in re.finditer(b"x+", repeat_mask)]
        )
    return ranges_per_row


def split_around_ranges(
    text: str | None, ranges: Sequence[tuple[int, int]]
) -> list[bytes]:
    bounds = [0, *(bound for span in ranges for bound in span), None]
    return [
        (text or "").encode()[start:end]
        for start, end in zip(bounds[::2], bounds[1::2])
    ]


def build_shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_components(
    rows: Sequence[Row], threshold_percent: int
) -> list[frozenset[int]]:
    """Return the row indices in each row's connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [build_shingle_set(text) for _, text in rows]
    components = [frozenset([i]) for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return components


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )
