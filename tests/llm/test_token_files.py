"""Tests for tokenization, bit packing and token file I/O."""

from __future__ import annotations

import os
import shutil
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.bit_packing import PackedFile, pack, unpack, write_packed
from tallyhouse.llm.token_files import (
    list_token_files,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tallyhouse.llm.tokens import DocumentEncoder
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    create_corpus,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.plainly import serialize_token_ids, encode_text

LETTERS = st.text(
    st.characters(categories=["L"], max_codepoint=0x600, include_characters=" .,!")
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path_and_encoder(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return path, DocumentEncoder(7, path)


def build_token_file(documents, width, block_ids):
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([doc_id]), pa.array([serialize_token_ids(ids)]))
        for doc_id, ids in enumerate(documents)
    ]
    write_packed(sink, batches, width, block_ids)
    return sink.getvalue().to_pybytes()


@settings(deadline=None)
@given(texts=st.lists(st.text() | LETTERS | st.text(" \t\ń a'sΣ1."), min_size=1))
def test_encoder_matches_reference_tokenizer(path_and_encoder, texts):
    path, encoder = path_and_encoder
    assert encoder(pa.array(texts)).to_pylist() == [
        serialize_token_ids([*encode_text(text, path), 7]) for text in texts
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_ids_are_packed_contiguously_lsb_first(width):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 1 << width, count, np.uint32)
        packed_int = sum(int(value) << (i * width) for i, value in enumerate(ids))
        assert pack(ids, width) == packed_int.to_bytes(
            (count * width + 7) // 8, "little"
        )
        assert unpack(pack(ids, width), width, count).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8], np.uint32), 3)


@given(st.integers(-5, 130), st.integers(-5, 130))
def test_packed_file_reads_arbitrary_ranges(start, stop):
    file = PackedFile(
        pa.BufferReader(
            build_token_file([range(50), [], range(50, 120)], width=7, block_ids=16)
        )
    )
    assert file.read(start, stop).tolist() == list(range(max(start, 0), min(stop, 120)))


def test_packed_file_detects_truncation_and_corruption():
    # These files are corrupted on purpose.
    content = build_token_file([range(100)], width=7, block_ids=16)
    with pytest.raises(ValueError, match="not a complete file"):
        PackedFile(pa.BufferReader(content[:-1]))
    corrupted_file = PackedFile(pa.BufferReader(b"\xff" + content[1:]))
    assert corrupted_file.read(16, 18).tolist() == [16, 17]
    with pytest.raises(ValueError, match="block 0"):
        corrupted_file.read(0, 1)


def test_token_stream_query_round_trips_documents_in_order(spark, sample_dir):
    documents = [
        (doc_id, [*encode_text(text), 1])
        for doc_id, text in sorted(read_sample_rows(sample_dir))
    ]
    offsets = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for (doc_id, ids), offset in zip(documents, offsets)
    ]
    assert sorted(collect_tuples(queries.token_stream(spark, sample_dir))) == expected


def test_edge_case_rows_form_contiguous_stream_and_orphan_files_are_ignored(
    sharded_spark, folder
):
    rows = make_edge_case_rows()
    folder = folder / "a name with spaces"
    write_token_files(
        with_clashing_columns(create_corpus(sharded_spark, rows)),
        DocumentEncoder(1),
        folder,
        ids_per_file=300,
    )
    files = sorted(Path(folder.path, "data").iterdir())
    shutil.copy(files[0], files[0].with_name("left-by-a-lost-task.bits"))

    actual = collect_tuples(read_token_files(folder).orderBy("start"))
    assert Counter((doc_id, ids) for doc_id, _, ids in actual) == Counter(
        (doc_id, serialize_token_ids([*encode_text(text), 1])) for doc_id, text in rows
    )
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[1] for row in actual] == list(
        accumulate((len(row[2]) // 4 for row in actual[:-1]), initial=0)
    )
    stream = b"".join(row[2] for row in actual)
    assert read_token_range(folder, 250, 1500).tobytes() == stream[1000:6000]
    assert list_token_files(folder).count() == len(files) > 4
    assert sum(file.stat().st_size for file in files) < 0.51 * len(stream)
    with pytest.raises(FileExistsError):
        write_token_files(
            create_corpus(sharded_spark, rows), DocumentEncoder(1), folder
        )
