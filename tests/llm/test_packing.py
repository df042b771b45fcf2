"""Tests for harmonic bin packing: each token is packed once, full sequences hold one size class, and padding is bounded."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    split_into_chunks,
    pack_documents,
    build_training_sequences,
)
from tallyhouse.llm.tokens import DocumentEncoder
from tests.llm.corpora import (
    create_corpus,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.plainly import serialize_token_ids, encode_text


def validate_and_group_sequences(chunks, capacity):
    """Group chunks by sequence, asserting that sequence IDs and offsets are contiguous and each sequence fits ``capacity``."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    assert list(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= capacity
    return list(sequences.values())


def assert_pieces_cover_documents(chunks, rows):
    next_offsets = Counter()
    ids_by_doc = {doc_id: [*encode_text(text), 2] for doc_id, text in rows}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            next_offsets[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        ) and chunk.length > 0
        assert chunk.ids_crc32 == zlib.crc32(
            serialize_token_ids(
                ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
            )
        )
        next_offsets[chunk.doc_id] += chunk.length
    assert next_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


@given(st.integers(1, 20_000))
def test_chunks_cover_document_contiguously_with_bounded_padding(length):
    chunks = list(split_into_chunks(length, 4096, 1 / 32))
    assert [start for start, _ in chunks] == [
        0,
        *(end for _, end in chunks[:-1]),
    ] and chunks[-1][1] == length
    assert all(4096 % (end - start) <= 128 for start, end in chunks)
    assert len(list(split_into_chunks(length, 4096, 1))) == -(-length // 4096)


def test_packed_pieces_query_packs_each_token_once_with_bounded_padding(
    spark, sample_dir
):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert_pieces_cover_documents(chunks, read_sample_rows(sample_dir))
    *leading_sequences, _ = validate_and_group_sequences(chunks, 4096)
    assert all(
        sum(chunk.length for chunk in sequence_chunks) >= 4096 - 128
        for sequence_chunks in leading_sequences
    )


def test_full_sequences_have_fixed_chunk_count_from_one_size_class(sharded_spark):
    docs_df = create_corpus(sharded_spark, [(i, prose(i, i % 40)) for i in range(300)])
    sequences = validate_and_group_sequences(
        pack_documents(docs_df, DocumentEncoder(2), 128, max_padding=1).collect(), 128
    )
    full_sequences = [chunks for chunks in sequences if not chunks[0].is_leftover]
    assert len(full_sequences) > 0.8 * len(sequences)
    assert all(
        {128 // chunk.length for chunk in chunks} == {len(chunks)}
        for chunks in full_sequences
    )
    assert all(
        chunk.length == chunk.doc_tokens
        for chunks in full_sequences
        for chunk in chunks
        if chunk.doc_tokens <= 128
    )


def test_padded_sequences_preserve_all_tokens_of_edge_case_rows(sharded_spark):
    rows, pad_id = make_edge_case_rows(), 70_000
    chunks_df = pack_documents(
        with_clashing_columns(create_corpus(sharded_spark, rows)),
        DocumentEncoder(2),
        500,
    )
    sequences = validate_and_group_sequences(chunks_df.collect(), 500)
    padded = (
        build_training_sequences(chunks_df, pad_id, 500)
        .orderBy("sequence_id")
        .collect()
    )
    for sequence, chunks in zip(padded, sequences, strict=True):
        assert sequence.lengths == [chunk.length for chunk in chunks]
        padding = serialize_token_ids([pad_id] * (500 - sum(sequence.lengths)))
        assert sequence.ids == b"".join(chunk.ids for chunk in chunks) + padding
    packed_ids = np.frombuffer(b"".join(sequence.ids for sequence in padded), "<u4")
    assert Counter(packed_ids[packed_ids != pad_id].tolist()) == Counter(
        token_id for _, text in rows for token_id in [*encode_text(text), 2]
    )
