"""Export staged tables for other systems and read the exports back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import LOAD_DATE
from tallyhouse.ingest.records import count_unparseable, parse_records
from tallyhouse.schema import ORDERS, REVIEWS
from tallyhouse.scratch import materialize, new_scratch_folder
from tallyhouse.sources.csv_folder import read_csv_folder, write_csv_feed
from tallyhouse.sources.staging import Staging


def reviews_csv_export(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Export one batch of reviews to CSV, preserving embedded line breaks, and return the rows read back."""
    export_dir = new_scratch_folder(spark, "export")
    write_csv_feed(
        Staging(spark, data_dir).batch(REVIEWS, load_date), REVIEWS, export_dir
    )
    records_df = read_csv_folder(export_dir, load_date).feed_records([REVIEWS])
    if unparseable_count := count_unparseable(records_df, REVIEWS):
        raise ValueError(f"{unparseable_count} exported reviews cannot be read back")
    return parse_records(records_df, REVIEWS)
