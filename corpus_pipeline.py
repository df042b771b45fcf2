"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact and near duplicates, then removes passages found in an earlier document. The
remaining text is tokenised and packed. Each stage is materialized before the next one reads it, so recomputation
after an executor failure is limited to part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import PACKING_END_ID
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.tokens import DocumentEncoder
from tallyhouse.llm.toxicity import drop_toxic, is_held_out, train_toxicity
from tallyhouse.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% five-word shingle similarity), keeping the smallest id in each cluster.

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id.

    All rows are kept and ``n_chars`` is recomputed.
    """
    deduped = remove_repeats(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks, with their ids, into 4096-token sequences. An empty text yields only the end token."""
    return pack_documents(docs, DocumentEncoder(PACKING_END_ID))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
