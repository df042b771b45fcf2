"""Serialise phrases into compressed blocks for shuffling.

A corpus yields roughly one phrase per twenty bytes. With one row per phrase, Spark's row overhead would exceed
the payload, so each batch's phrases for a bucket are shuffled as a single compressed block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.buffers import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    runs,
)

BLOCK_SCHEMA = "bucket long, places binary, phrases binary"

_BLOCK_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "places": pa.binary(), "phrases": pa.binary()}
)
_LOCATION_COLUMNS = {"doc_id": "<i8", "variant": "<i8", "start": "<i4", "lead": "<i2"}
_LOCATION_DTYPE = np.dtype(
    [*_LOCATION_COLUMNS.items(), ("size", "<i2"), ("bucket", "<u4")]
)


def encode_blocks(
    phrases: pa.RecordBatch,
    indices: np.ndarray,
    buckets: np.ndarray,
    buckets_per_block: int,
) -> pa.RecordBatch:
    """Encode the phrases at ``indices`` into one block per ``buckets_per_block`` consecutive buckets.

    Each block is keyed by the bucket of one of its phrases. Only one block's bytes are copied at a time.
    """
    order = indices[np.argsort(buckets[indices] // buckets_per_block, kind="stable")]
    texts, locations, buckets = (
        phrases["phrase"],
        _build_locations(phrases, buckets).take(order),
        buckets[order],
    )
    compress = zstandard.ZstdCompressor().compress

    def encode_block(run: slice) -> dict:
        content, _ = flatten_bytes(texts.take(order[run]))
        return {
            "bucket": buckets[run.start],
            "places": compress(_to_byte_planes(locations[run])),
            "phrases": compress(content),
        }

    return pa.RecordBatch.from_pylist(
        [encode_block(run) for run in runs(buckets // buckets_per_block)],
        _BLOCK_ARROW_SCHEMA,
    )


def encode_location_block(phrases: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Encode the phrases' locations, without their text, as a single block keyed by an arbitrary bucket."""
    locations = _build_locations(phrases, np.zeros(len(phrases), np.int64))
    bucket = int(locations["doc_id"].sum() + locations["start"].sum()) % n_buckets
    return pa.record_batch(
        [[bucket], [zstandard.compress(_to_byte_planes(locations))], [None]],
        _BLOCK_ARROW_SCHEMA,
    )


def read_places(compressed: bytes) -> np.ndarray:
    """Decode a block's locations into one record per phrase: its location columns, ``size`` and ``bucket``."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        _LOCATION_DTYPE.itemsize, -1
    )
    return planes.T.copy().view(_LOCATION_DTYPE).ravel()


def decode_blocks(
    blocks: Sequence[tuple[np.ndarray, bytes]],
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the phrases and their buckets, given each block's decoded locations and compressed text."""
    locations = np.concatenate([locations for locations, _ in blocks])
    data = np.frombuffer(
        b"".join(zstandard.decompress(compressed) for _, compressed in blocks), np.uint8
    )
    columns = {name: locations[name].copy() for name in _LOCATION_COLUMNS}
    return (
        pa.record_batch(
            columns
            | {"phrase": to_binary_array(data, sizes_to_offsets(locations["size"]))}
        ),
        locations["bucket"],
    )


def _build_locations(phrases: pa.RecordBatch, buckets: np.ndarray) -> np.ndarray:
    sizes = np.diff(flatten_bytes(phrases["phrase"])[1])
    return np.rec.fromarrays(
        [*(phrases[name].to_numpy() for name in _LOCATION_COLUMNS), sizes, buckets],
        dtype=_LOCATION_DTYPE,
    )


def _to_byte_planes(locations: np.ndarray) -> bytes:
    """Transpose records into byte planes, which compress well because most byte positions barely vary."""
    return (
        np.frombuffer(locations.tobytes(), np.uint8)
        .reshape(-1, _LOCATION_DTYPE.itemsize)
        .T.tobytes()
    )
