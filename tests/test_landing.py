"""Tests for the RAW layer and the CSV folder source. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.ingest.landing import (
    inventory,
    land_deliveries,
    parse_load_date,
    scan_batch,
)
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import GEOLOCATION, ORDERS, REVIEWS, SELLERS
from tallyhouse.sources import csv_folder
from tallyhouse.sources.deliveries import DeliveredFile
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.raw import RawLayer
from tests.comparison import collect_sorted_tuples
from tests.tables import DAY_1, DAY_2, DAY_3, File, create_deliveries

HEADER = "\ufeffid,text"


@pytest.fixture(scope="module")
def tiny_splits(spark):
    """Create a session with tiny input splits, so that records and line terminators cross split boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "23")
    return session


def texts(records_df) -> list[str]:
    return sorted(row.record_text for row in records_df.collect())


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.text('a,"\r\n\ufeffé', max_size=12) | st.sampled_from([HEADER, HEADER[1:]]),
        max_size=40,
    )
)
def test_raw_layer_round_trips_arbitrary_records(
    tiny_splits, tmp_path_factory, records
):
    raw = RawLayer(Folder(tiny_splits, str(tmp_path_factory.mktemp("raw"))))
    records_df = create_local_dataframe(
        tiny_splits, [(text,) for text in records], "record_text string"
    ).coalesce(2)
    raw.land(DeliveredFile(1, REVIEWS, DAY_1, HEADER), records_df)
    assert texts(raw.records(raw.batch(REVIEWS, DAY_1))) == sorted(records)


def test_raw_part_files_are_plain_csv_with_header(spark, warehouse):
    records_df = create_local_dataframe(
        spark,
        [('1,"dos\r\nlines"',), ("2,plain",), ('3,"a ""b"""',)],
        "record_text string",
    )
    batch = warehouse.raw.land(DeliveredFile(1, REVIEWS, DAY_1, "id,text"), records_df)
    assert batch.relative_path == "reviews/ingest_date=2025-12-01"
    actual = {}
    for part in Path(warehouse.raw.root.path, batch.relative_path).glob("part-*"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            actual |= dict(csv.reader(csv_file))
    assert actual == {"id": "text", "1": "dos\r\nlines", "2": "plain", "3": 'a "b"'}
    deliveries = csv_folder.read_csv_folder(
        warehouse.raw.root, DAY_1, {"reviews": batch.relative_path}
    )
    assert (
        texts(deliveries.records)
        == texts(warehouse.raw.records(batch))
        == texts(records_df)
    )


def test_landing_overwrites_only_target_batch_and_warns_about_missing_feeds(
    spark, warehouse, tmp_path, caplog
):
    initial_files = [
        File("sellers.csv", DAY_1, ["a"]),
        File("sellers.csv", DAY_2, ["b", "b"]),
        File("orders.csv", DAY_2, ["c"]),
    ]
    land_deliveries(
        create_deliveries(spark, tmp_path / "first", *initial_files),
        warehouse.raw,
        [DAY_1, DAY_2],
    )
    new_files = [
        File("orders.csv", DAY_2, ["d", "e"]),
        File("orders.csv", DAY_2, []),
        File("Sellers.CSV", DAY_2, ["f"]),
    ]
    caplog.clear()
    land_deliveries(
        create_deliveries(spark, tmp_path / "second", *new_files),
        warehouse.raw,
        "2025-12-02",
    )

    assert "sellers.csv" in caplog.text
    assert collect_sorted_tuples(inventory(warehouse.raw).drop("batch_folder")) == [
        ("orders", DAY_2, 0),
        ("sellers", DAY_1, 1),
        ("sellers", DAY_2, 2),
    ]


def test_lands_all_feed_dates_in_one_job_with_batch_header_in_each_part_file(
    spark, warehouse
):
    records_df = spark.range(30, numPartitions=3).selectExpr(
        "cast(id AS string) AS record_text"
    )
    files = [
        DeliveredFile(day.day, SELLERS, day, f"header of {day}")
        for day in (DAY_2, DAY_1, DAY_3)
    ]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "landing")
    batches = warehouse.raw.land_together(dict.fromkeys(files, records_df))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("landing")) == 1
    for batch in batches:
        parts = Path(warehouse.raw.root.path, batch.relative_path).glob("part-*")
        assert [part.read_text().splitlines()[0] for part in parts] == [
            batch.file.header_text
        ] * 3
        assert texts(warehouse.raw.records(batch)) == texts(records_df)


def test_load_date_defaults_to_today(spark, warehouse, tmp_path):
    deliveries = create_deliveries(
        spark,
        tmp_path,
        File("orders.csv", date.today(), ["a"]),
        File("sellers.csv", DAY_1, []),
    )
    assert [
        batch.file.feed for batch in land_deliveries(deliveries, warehouse.raw)
    ] == [ORDERS]


@pytest.mark.parametrize(
    "value",
    ["2025-02-30", "20251203", "2025-12-3", "../2025-12-03", datetime(2025, 12, 3)],
)
def test_parse_load_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        parse_load_date(value)


def test_missing_or_malformed_batch_is_logged_and_scans_as_empty(
    spark, warehouse, tmp_path, caplog
):
    deliveries = create_deliveries(
        spark, tmp_path, File("geolocation.csv", DAY_1, ["01,2,3,city,ST", "01,2,3"])
    )
    land_deliveries(deliveries, warehouse.raw, DAY_1)
    assert scan_batch(warehouse.raw, GEOLOCATION, DAY_1).isEmpty()
    assert scan_batch(warehouse.raw, GEOLOCATION, DAY_2).isEmpty()
    assert "1 unreadable records" in caplog.text
    assert "no geolocation batch for 2025-12-02" in caplog.text


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_csv_records_across_split_boundaries(tiny_splits, tmp_path, line_end):
    reviews = [f'{i},"' + 'line ""quoted""\r\n\n' * (i % 4) + '",x' for i in range(25)]
    sellers = [f"{i},01234,city,ST" for i in range(10)]
    (tmp_path / "export.csv").write_text(
        line_end.join([HEADER, *reviews]), encoding="utf-8", newline=""
    )
    (tmp_path / "sellers.csv").write_text(
        line_end.join(["header", *sellers, ""]), encoding="utf-8", newline=""
    )
    (tmp_path / "orders.csv").write_text("")

    deliveries = csv_folder.read_csv_folder(
        Folder(tiny_splits, str(tmp_path)), DAY_1, {"reviews": "export.csv"}
    )
    actual = {
        file.feed: (file.header_text, texts(deliveries.records_of(file)))
        for file in deliveries.listing()
    }
    assert actual == {
        REVIEWS: ("id,text", sorted(reviews)),
        SELLERS: ("header", sellers),
        ORDERS: ("", []),
    }


def test_only_first_line_of_each_part_file_is_treated_as_header(spark, tmp_path):
    bin_packing_session = spark.newSession()
    bin_packing_session.conf.set("spark.sql.files.openCostInBytes", "0")
    bin_packing_session.conf.set("spark.sql.files.minPartitionNum", "2")
    parts = [[f"{i},plain", "header", f'{i},"first\nheader\nlast"'] for i in range(6)]
    (tmp_path / "reviews.csv").mkdir()
    for i, records in enumerate(parts):
        (tmp_path / "reviews.csv" / f"part-{i}").write_text(
            "\n".join(["header", *records])
        )
    deliveries = csv_folder.read_csv_folder(
        Folder(bin_packing_session, str(tmp_path)), DAY_1
    )
    assert texts(deliveries.records) == sorted(
        text for records in parts for text in records
    )


def test_multi_batch_read_uses_per_batch_headers_and_line_terminators(
    spark, warehouse, tmp_path
):
    contents_by_date = {
        DAY_1: ("one", ["two", "one", "one"]),
        DAY_2: ("two", ["one"]),
        DAY_3: ("one", ["a\r\nb"]),
    }
    files = [
        File("reviews.csv", day, records, header)
        for day, (header, records) in contents_by_date.items()
    ]
    batches = land_deliveries(
        create_deliveries(spark, tmp_path, *files), warehouse.raw, contents_by_date
    )
    assert collect_sorted_tuples(warehouse.raw.records(*batches)) == sorted(
        ("reviews", file.ingest_date, text) for file in files for text in file.records
    )


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_unbalanced_quote_does_not_corrupt_other_records_or_part_files(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    valid = [
        f'{i},"two\n""lines""\n","and\nmore"' if i % 10 == 0 else f"{i},plain"
        for i in range(100)
    ]
    first_part = [
        *valid[:5],
        '100,a 32" tv',
        *valid[5:50],
        '101,"cut off',
        *valid[50:],
        '102,"never closed',
        "103,e",
    ]
    second_part = ['104,closes nothing"', '105,a 32" tv,"on\ntwo lines"', *valid[:21]]
    (tmp_path / "reviews.csv").mkdir()
    for i, records in enumerate([first_part, second_part]):
        (tmp_path / "reviews.csv" / f"part-{i}").write_text(
            "\n".join(["header", *records])
        )
    assert texts(
        csv_folder.read_csv_folder(Folder(session, str(tmp_path)), DAY_1).records
    ) == sorted(first_part + second_part)
