"""Pack documents into training sequences with the Harmonic bin-packing algorithm.

See Lee and Lee, "A simple on-line bin-packing algorithm" (1985). A chunk whose length lies in
(capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of that class holds k chunks. Each
task keeps one open sequence per class and runs independently of the others, so tokens are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import as_list
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    map_batches,
    split_text_batches,
)
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.scratch import materialize

CAPACITY = 4096
MAX_PADDING = 1 / 32

_PIECES_PER_BATCH = 1000
_PLACEMENT_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, is_leftover boolean, position long"


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per chunk.

    Each row has ``doc_id``, the chunk's ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``ids``, ``ids_crc32``, a ``sequence_id`` (contiguous from 0) and an ``offset`` within that sequence.

    A document is split only if it exceeds ``capacity`` or would leave more than ``max_padding`` of its slot
    empty; a value of 1 gives plain Harmonic packing. Sequences still open when their tasks end
    (``is_leftover``) are concatenated and split at ``capacity``, so only the last of them can be short.

    Every row is packed, even with a null or duplicate id; an empty text yields just its end token. Which
    documents share a sequence depends on how the input is partitioned.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    schema = ddl_to_arrow_schema(_PLACEMENT_SCHEMA)

    def iter_chunks(batches: Batches) -> Iterator[_Chunk]:
        for batch in split_text_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                as_list(broadcast_encoder.value(batch["text"])),
            ):
                doc_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
                for start, end in split_into_chunks(doc_tokens, capacity, max_padding):
                    yield _Chunk(
                        doc_id,
                        start,
                        doc_tokens,
                        ids[
                            start
                            * TOKEN_ID_DTYPE.itemsize : end
                            * TOKEN_ID_DTYPE.itemsize
                        ],
                    )

    def pack_partition(batches: Batches) -> Batches:
        placements = _pack_by_size_class(iter_chunks(batches), capacity)
        while rows := list(islice(placements, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema)

    placements = map_batches(
        select_id_and_text(docs), pack_partition, _PLACEMENT_SCHEMA
    ).withColumns(
        {
            "worker": F.spark_partition_id(),
            "length": (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"),
        }
    )
    return _assign_sequence_ids(materialize(placements), capacity)


def build_training_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``capacity`` and chunk ``lengths`` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("pieces")
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.call_function(
        "rpad", ids, F.lit(capacity * TOKEN_ID_DTYPE.itemsize), padding
    ).alias("ids")
    by_sequence = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return by_sequence.select(
        "sequence_id",
        padded,
        F.col("pieces.length").alias("lengths"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def split_into_chunks(
    length: int, capacity: int, max_padding: float
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` token range of each chunk of a document.

    A chunk that would need too much padding in its size class is cut to fill a slot of the next class, and
    the remainder is split in the same way.
    """
    start = 0
    while remaining := length - start:
        size_class = capacity // remaining
        fits = size_class and size_class * remaining >= capacity * (1 - max_padding)
        end = length if fits else start + capacity // (size_class + 1)
        yield start, end
        start = end


def _pack_by_size_class(chunks: Iterable[_Chunk], capacity: int) -> Iterator[tuple]:
    """Assign each chunk a token position within this task's full sequences, or else within its leftovers."""

    def assign_positions(
        group: Iterable[_Chunk], is_leftover: bool, position: int
    ) -> Iterator[tuple]:
        for chunk in group:
            yield *chunk, is_leftover, position
            position += chunk.length

    open_sequences, n_full = defaultdict(list), 0
    for chunk in chunks:
        size_class = capacity // chunk.length
        open_sequences[size_class].append(chunk)
        if len(open_sequences[size_class]) == size_class:
            yield from assign_positions(
                open_sequences.pop(size_class), False, n_full * capacity
            )
            n_full += 1
    yield from assign_positions(chain.from_iterable(open_sequences.values()), True, 0)


def _assign_sequence_ids(placements: DataFrame, capacity: int) -> DataFrame:
    """Convert task-local positions to global sequence ids. At most two rows per task are collected and broadcast."""
    extents = placements.groupBy("is_leftover", "worker").agg(
        F.max(F.col("position") + F.col("length"))
    )
    base_offsets, base_offset = [], 0
    for is_leftover, partition_id, extent in sorted(extents.collect()):
        base_offsets.append((is_leftover, partition_id, base_offset))
        base_offset += extent if is_leftover else -(-extent // capacity) * capacity
    offset_lookup = create_local_dataframe(
        placements.sparkSession,
        base_offsets,
        "is_leftover boolean, worker int, origin long",
    )
    with_global_positions = placements.join(
        F.broadcast(offset_lookup), ["is_leftover", "worker"]
    ).withColumns(
        {
            "first": F.col("origin") + F.col("position"),
            "end": F.col("origin") + F.col("position") + F.col("length"),
        }
    )
    sequence_ids = F.sequence(
        F.expr(f"first div {capacity}"), F.expr(f"(end - 1) div {capacity}")
    )
    sequence_start = F.col("sequence_id") * capacity
    overlap_start = F.greatest("first", sequence_start)
    offset_in_chunk = overlap_start - F.col("first")
    length = F.least("end", sequence_start + capacity) - overlap_start
    ids = F.substring(
        "ids",
        (offset_in_chunk * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return with_global_positions.withColumn(
        "sequence_id", F.explode(sequence_ids)
    ).select(
        "doc_id",
        (F.col("start") + offset_in_chunk).alias("start"),
        length.alias("length"),
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        (overlap_start - sequence_start).alias("offset"),
        "is_leftover",
        ids.alias("ids"),
    )
