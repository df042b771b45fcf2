"""Store a corpus as one stream of bit-packed token ids, sharded into files that tasks write and read in parallel."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bit_packing import PackedFile, write_packed
from tallyhouse.llm.buffers import flatten_bytes, runs
from tallyhouse.llm.corpus import select_id_and_text
from tallyhouse.llm.task_files import (
    MANIFEST,
    require_empty_folder,
    create_file,
    repartition_files,
    new_file_name,
    open_file,
)
from tallyhouse.llm.tasks import Batches, map_batches, split_text_batches
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.scratch import materialize
from tallyhouse.sources.filesystem import Folder

IDS_PER_FILE = 1 << 27

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"


def write_token_files(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    folder: Folder,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Write all documents' token ids in ascending ``doc_id`` order, packed to the vocabulary's bit width.

    Duplicate rows are kept, and an empty text is stored as just the end id. Null ``doc_id`` values sort last, and
    ties are broken by a hash of the text. Files roll over after the document that reaches ``ids_per_file``.
    """
    root = require_empty_folder(folder)
    bit_width = max(encoder.largest_id().bit_length(), 1)
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def encode_batches(batches: Batches) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        tokens_written = 0
        for batch in split_text_batches(batches):
            token_ids = broadcast_encoder.value(batch["text"])
            offsets = (
                tokens_written + flatten_bytes(token_ids)[1] // TOKEN_ID_DTYPE.itemsize
            )
            file_indices = offsets[:-1] // ids_per_file
            tokens_written = offsets[-1]
            for run in runs(file_indices):
                yield int(file_indices[run.start]), batch["doc_id"][run], token_ids[run]

    def write_partition(batches: Batches) -> Batches:
        for file_index, chunks in groupby(
            encode_batches(batches), key=lambda chunk: chunk[0]
        ):
            name = new_file_name(file_index, ".bits")
            with create_file(f"{root}/{name}") as sink:
                n_documents, n_tokens = write_packed(
                    sink, (chunk[1:] for chunk in chunks), bit_width
                )
            yield pa.record_batch(
                {"file": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    # Salt with the source partition id so that a heavily duplicated row can span several range partitions.
    salted_df = select_id_and_text(docs_df).withColumn("source", F.spark_partition_id())
    sorted_df = (
        salted_df.repartitionByRange(*sort_keys, "source")
        .sortWithinPartitions(*sort_keys)
        .drop("source")
    )
    files_df = with_global_row_number(
        materialize(map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)),
        ["file"],
        "no",
        {"end": "n_tokens"},
    )
    manifest_df = files_df.select(
        "file",
        "n_documents",
        "n_tokens",
        (F.col("end") - F.col("n_tokens")).alias("start"),
    )
    manifest_df.write.parquet((folder / MANIFEST).path)


def list_token_files(folder: Folder) -> DataFrame:
    """Read the manifest: each file's name, ``n_documents``, ``n_tokens`` and ``start`` offset in the stream."""
    return folder.spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        (folder / MANIFEST).path
    )


def read_token_files(folder: Folder) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream and ``ids``. A corrupt file fails the job."""
    root = folder.absolute_path()

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(f"{root}/{entry['file']}") as source:
                    for doc_ids, starts, token_ids in PackedFile(source).documents():
                        yield pa.record_batch(
                            {
                                "doc_id": doc_ids,
                                "start": starts + entry["start"],
                                "ids": token_ids,
                            }
                        )

    return map_batches(
        repartition_files(list_token_files(folder)),
        read_partition,
        "doc_id long, start long, ids binary",
    )


def read_token_range(folder: Folder, start: int, stop: int) -> np.ndarray:
    """Read the token ids at offsets ``[start, stop)``, such as one training window, in the calling process."""
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    chunks = [np.empty(0, TOKEN_ID_DTYPE)]
    for entry in list_token_files(folder).filter(overlaps).orderBy("start").collect():
        with open_file(f"{folder.absolute_path()}/{entry.file}") as source:
            chunks.append(
                PackedFile(source).read(start - entry.start, stop - entry.start)
            )
    return np.concatenate(chunks)
