"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

    blocks   ``ids_per_block`` ids of ``bit_width`` bits each, LSB first; only the last block may be shorter
    index    end offset and CRC-32 of each block, then id and end token offset of each document
    footer   bit width, ids per block, block count, document count, and the magic bytes ``THBITS01``

All numbers are little-endian. The index follows the data so that files can be written as a stream.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.buffers import SLICE_BYTES, to_binary_array, flatten_bytes, runs
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE

BLOCK_IDS = 1 << 15

_MAGIC = b"THBITS01"
_FOOTER = struct.Struct("<IIQQ8s")
_BLOCK_DTYPE = np.dtype([("end", "<i8"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_LANES = 8


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ``ids`` into ``bit_width`` bits each. Groups of eight are byte-aligned, so every eighth id shares a shift."""
    if int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit in {bit_width} bits")
    groups = np.zeros((len(ids) // _LANES + 1, _LANES), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bit_width + 8), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bit_width, 8)
        packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= (
            groups[:, lane] << shift
        )
    return packed[:, :bit_width].tobytes()[: (len(ids) * bit_width + 7) // 8]


def unpack(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack``."""
    groups = np.empty((count // _LANES + 1, _LANES), TOKEN_ID_DTYPE)
    padded = packed + bytes(bit_width + 8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bit_width, 8)
        groups[:, lane] = (
            np.ndarray(len(groups), "<u8", padded, byte_offset, bit_width) >> shift
        ) & ((1 << bit_width) - 1)
    return groups.ravel()[:count]


def write_packed(
    sink: pa.NativeFile,
    documents: Iterable[tuple[pa.Array, pa.Array]],
    bit_width: int,
    ids_per_block: int = BLOCK_IDS,
) -> tuple[int, int]:
    """Write batches of document ids and their token ids. Returns the document count and token count."""
    block_index = []
    doc_index = []
    pending_ids = np.empty(0, TOKEN_ID_DTYPE)
    n_tokens = 0

    def write_block(ids: np.ndarray) -> None:
        packed = pack(ids, bit_width)
        sink.write(packed)
        block_index.append((sink.tell(), zlib.crc32(packed)))

    for doc_ids, token_ids in documents:
        data, offsets = flatten_bytes(token_ids)
        end_offsets = n_tokens + offsets[1:] // TOKEN_ID_DTYPE.itemsize
        doc_index.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_valid(), end_offsets],
                dtype=_DOCUMENT_DTYPE,
            )
        )
        n_tokens += len(data) // TOKEN_ID_DTYPE.itemsize
        pending_ids = np.concatenate([pending_ids, data.view(TOKEN_ID_DTYPE)])
        while len(pending_ids) >= ids_per_block:
            write_block(pending_ids[:ids_per_block])
            pending_ids = pending_ids[ids_per_block:]
    if len(pending_ids):
        write_block(pending_ids)
    for index_chunk in (np.array(block_index, _BLOCK_DTYPE), *doc_index):
        sink.write(index_chunk.tobytes())
    n_documents = sum(map(len, doc_index))
    sink.write(
        _FOOTER.pack(bit_width, ids_per_block, len(block_index), n_documents, _MAGIC)
    )
    return n_documents, n_tokens


class PackedFile:
    """Random-access reader for files written by ``write_packed``. Only the index is held in memory."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.width, self._block_ids, n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index = source.read_at(index_size, footer_offset - index_size)
        self._blocks = np.frombuffer(index, _BLOCK_DTYPE, n_blocks)
        self._documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self._block_offsets = np.append(0, self._blocks["end"])
        self._starts = np.append(0, self._documents["end"])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``. Only the blocks needed are fetched and CRC-checked."""
        start, stop = max(start, 0), min(stop, len(self))
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(block_no)
            for block_no in range(first_block, (stop - 1) // self._block_ids + 1)
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            offset : offset + max(stop - start, 0)
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
        """Yield all documents in batches of a few megabytes, as (document ids, start token offsets, token ids)."""
        for doc_slice in runs(
            self._starts[:-1] * TOKEN_ID_DTYPE.itemsize // SLICE_BYTES
        ):
            entries = self._documents[doc_slice]
            offsets = self._starts[doc_slice.start : doc_slice.stop + 1]
            token_ids = self.read(int(offsets[0]), int(offsets[-1]))
            doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
            yield doc_ids, offsets[:-1], to_binary_array(
                token_ids, offsets - offsets[0]
            )

    def _block(self, block_no: int) -> np.ndarray:
        start, end = self._block_offsets[block_no : block_no + 2].tolist()
        packed = self._source.read_at(end - start, start)
        if zlib.crc32(packed) != self._blocks["crc"][block_no]:
            raise ValueError(
                f"block {block_no} of a file of packed token ids is damaged"
            )
        return unpack(
            packed,
            self.width,
            min(self._block_ids, len(self) - block_no * self._block_ids),
        )
