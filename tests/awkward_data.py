"""Generate small random tables and deliveries with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted CSV records.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

from tallyhouse import schema
from tests.tables import File, write_tables

LOAD_DATES = [date(2025, 11, day) for day in (10, 12, 14, 24)] + [
    date(2025, 12, day) for day in (2, 3)
]
DELIVERY_DATES = [date(2025, 11, 14), date(2025, 12, 3), date(2025, 12, 4)]

# Strings that differ only in case, padding or Unicode normalization, and two that sort differently in UTF-16.
_CONFUSABLE_STRINGS = ["", "a", "A", "a ", "\u00e9", "e\u0301", "\uffed", "\U0001f600"]
_FREE_TEXTS = [
    "NULL",
    "\\N",
    "a,b",
    'say "hi"',
    "two\nlines",
    "dos\r\n\nlines\r",
    "ends in \\",
    "\ufeffmark",
    "\x00",
]
_VALUES_BY_TYPE = {
    schema.STRING: _CONFUSABLE_STRINGS[:5],
    schema.INT: [-(2**31), -1, 0, 1, 2, 3, 4, 5, 6, 2**31 - 1],
    schema.MONEY: [
        Decimal(text)
        for text in ("0.00", "0.01", "-5.00", "5.00", "10.00", "33.33", "99999999.99")
    ],
    schema.DATE: [
        date(2025, 3, 9),
        date(2025, 9, 1),
        date(2025, 11, 11),
        date(2025, 11, 20),
    ],
    # Before the Unix epoch, in and around a DST gap and overlap, and on period boundaries.
    schema.TIMESTAMP_NTZ: [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2024, 2, 29),
        datetime(2025, 3, 9, 1, 30),
        datetime(2025, 3, 9, 2, 30, 0, 900000),
        datetime(2025, 3, 9, 2, 30, 1, 100000),
        datetime(2025, 8, 31, 23, 59, 59, 999999),
        datetime(2025, 9, 1),
        datetime(2025, 11, 2, 1, 30),
        datetime(2025, 11, 12, 12),
        datetime(2025, 11, 25, 8, 0, 0, 1),
    ],
}
_IDS_BY_COLUMN = {
    "order_id": _CONFUSABLE_STRINGS + [f"o{i}" for i in range(40)],
    "customer_id": _CONFUSABLE_STRINGS + [f"c{i}" for i in range(20)],
    "customer_unique_id": _CONFUSABLE_STRINGS + [f"c{i}" for i in range(20)],
    "product_id": _CONFUSABLE_STRINGS + [f"p{i}" for i in range(12)],
    "seller_id": _CONFUSABLE_STRINGS,
    "review_id": _CONFUSABLE_STRINGS,
    "review_comment_title": _FREE_TEXTS,
    "review_comment_message": [*_FREE_TEXTS, '"long"\n' * 3000],
    "city": _FREE_TEXTS,
    "lat": ["-23.5", " -23.50 ", "+48.1", "90", "NaN"],
    "lng": ["-46.6", "11.6", "-180", "180.5", "0"],
}
_INVALID_VALUES_BY_TYPE = {
    schema.INT: ["1.0", "2147483648", '""', " ", "1e3", "\u0661", "\t1", "1 2"],
    schema.MONEY: ['"1,5"', "9999999999.995", ".5", "5.", "NaN", '""', "1e2"],
    schema.DATE: ["2025-02-29", "2025", "2025-01-01 25:00:00", "2025-1-1", '""'],
    schema.TIMESTAMP_NTZ: [
        "2025-01-01T10:00:00",
        "2025-01-01 24:00:00",
        "0000-01-01",
        "2025-01-01 10:00:00.1234567",
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    files = [
        _generate_file(rng, feed, day)
        for feed in schema.FEEDS
        for day in [*DELIVERY_DATES, DELIVERY_DATES[1]]
    ]
    files += [
        File("Orders.csv", date(2025, 12, 9), ["stray"]),
        File("sellers.csv", LOAD_DATES[0], []),
    ]
    rng.shuffle(files)
    files.append(
        _generate_file(rng, schema.GEOLOCATION, DELIVERY_DATES[1], fault_rate=0)
    )
    return write_tables(
        output_dir,
        files,
        **{feed.name: _generate_snapshots(rng, feed) for feed in schema.STAGED_FEEDS},
    )


def _generate_value(rng: Random, feed: schema.Feed, column: str) -> object:
    if column not in feed.key and rng.random() < 0.12:
        return None
    return rng.choice(
        _IDS_BY_COLUMN.get(column) or _VALUES_BY_TYPE[feed.columns[column]]
    )


def _generate_distinct_rows(
    rng: Random, feed: schema.Feed, max_rows: int
) -> list[dict]:
    rows = [
        {column: _generate_value(rng, feed, column) for column in feed.columns}
        for _ in range(max_rows)
    ]
    return (
        list({tuple(row[column] for column in feed.key): row for row in rows}.values())
        if feed.key
        else rows
    )


def _generate_snapshots(rng: Random, feed: schema.Feed) -> list[dict]:
    """Generate snapshots whose rows change, disappear and reappear. Omit one load date (the latest for sellers)."""
    current_rows = _generate_distinct_rows(rng, feed, 120 if len(feed.key) > 1 else 60)
    staged_rows = []
    missing_date = (
        LOAD_DATES[-1] if feed is schema.SELLERS else rng.choice(LOAD_DATES[:-1])
    )
    for load_date in sorted(set(LOAD_DATES) - {missing_date}):
        for row in current_rows:
            if rng.random() < 0.3:
                column = rng.choice(feed.attributes)
                row[column] = _generate_value(rng, feed, column)
            if rng.random() < 0.85:
                staged_rows.append(row | {"ingest_date": load_date})
    return staged_rows


def _generate_file(
    rng: Random, feed: schema.Feed, load_date: date, fault_rate: float = 0.45
) -> File:
    header = rng.choice(["", "\ufeff"]) + ",".join(feed.columns)
    typed_rows = _generate_distinct_rows(rng, feed, 25)
    records = [",".join(_format_csv_fields(rng, feed, row)) for row in typed_rows]
    if rng.random() < fault_rate:
        records += [
            _corrupt_record(rng, feed, rng.choice(typed_rows), header)
            for _ in range(rng.choice([1, 12]))
        ]
    rng.shuffle(records)
    return File(feed.file_name, load_date, records, header)


def _format_csv_fields(rng: Random, feed: schema.Feed, row: dict) -> list[str]:
    """Serialize the row's values as CSV fields, choosing a random valid format for each."""
    fields = []
    for column, data_type in feed.columns.items():
        text = "" if row[column] is None else str(row[column])
        if text and data_type != schema.STRING:
            prefix = (
                rng.choice(["", "+", "00"])
                if data_type in (schema.INT, schema.MONEY) and text[0] != "-"
                else ""
            )
            suffix = rng.choice(
                {schema.MONEY: ["", "4999", "5"], schema.DATE: ["", " 23:59:59"]}.get(
                    data_type, [""]
                )
            )
            text = (
                rng.choice(["", " "]) + prefix + text + suffix + rng.choice(["", "  "])
            )
        if row[column] is not None and (
            not text or set(text) & set(',"\r\n') or rng.random() < 0.2
        ):
            text = '"' + text.replace('"', '""') + '"'
        fields.append(text)
    return fields


def _corrupt_record(rng: Random, feed: schema.Feed, row: dict, header: str) -> str:
    fields = _format_csv_fields(rng, feed, row)
    field_index = rng.randrange(len(fields))
    invalid_values = _INVALID_VALUES_BY_TYPE.get(
        list(feed.columns.values())[field_index], [""]
    )
    replacement = rng.choice(
        rng.choice(
            [invalid_values, ["", '"open', '"shut"x', 'in"side', "a\nb", "a\r\nb"]]
        )
    )
    corrupted = ",".join(
        [*fields[:field_index], replacement, *fields[field_index + 1 :]]
    )
    duplicate = ",".join(fields)
    return rng.choice(
        [
            corrupted,
            corrupted,
            corrupted,
            duplicate,
            duplicate + ",",
            ",".join(fields[:-1]),
            "",
            header,
        ]
    )
