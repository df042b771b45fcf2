"""Order tables built from a stream of snapshot rows, which may be duplicated or arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import truncate_to_day
from tallyhouse.schema import BIGINT, DATE, INT, ORDERS, TableSpec
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import Partitioning, StoredTable
from tallyhouse.streaming.increments import delivered_ms, process_available_batches

_ARRIVAL_COLUMNS = {"increment_no": BIGINT, "delivered_ms": BIGINT}

ORDER_RUNS = TableSpec(
    "order_runs",
    {
        **ORDERS.staged.columns,
        "first_ingest_date": DATE,
        **_ARRIVAL_COLUMNS,
        "run": INT,
    },
    ("run", *ORDERS.key),
)
DAILY_ORDERS = TableSpec(
    "daily_orders", {"purchase_date": DATE, "orders_cnt": BIGINT}, ("purchase_date",)
)


@dataclass(frozen=True)
class CurrentOrders:
    """The latest state of each order, stored in a few LSM-style runs that are each deduplicated by order ID."""

    runs: StoredTable

    def read(self) -> DataFrame:
        """Return the latest row for each order."""
        return _get_latest_order_state(self.runs.read()).drop(*_ARRIVAL_COLUMNS)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as a new run, compacting into it any run up to twice its accumulated size.

        This limits write amplification and keeps the run count logarithmic. Old runs are truncated only
        after the new run is written, and duplicates left across runs by an interruption are harmless.
        """
        run_sizes = dict(self.runs.read().groupBy("run").count().collect())
        total_size, runs_to_compact = batch_df.count(), []
        for run_id in sorted(run_sizes, key=run_sizes.get):
            if run_sizes[run_id] <= 2 * total_size:
                total_size = total_size + run_sizes[run_id]
                runs_to_compact = [*runs_to_compact, run_id]
        new_run_id = next(run_id for run_id in count() if run_id not in run_sizes)
        updates_df = batch_df.withColumns(
            {"first_ingest_date": F.col("ingest_date"), "increment_no": F.lit(batch_id)}
        )
        compacted_df = _get_latest_order_state(
            self.runs.read(runs_to_compact).drop("run").unionByName(updates_df)
        )
        self.runs.replace(
            compacted_df.withColumn("run", F.lit(new_run_id)),
            [new_run_id, *runs_to_compact],
        )


def track_current_orders(orders_df: DataFrame, state_dir: Folder) -> CurrentOrders:
    """Maintain each order's latest row by load date, along with its first load date, in ``state_dir``.

    Ties on load date are resolved in favor of the later delivery, which is treated as a correction.
    """
    current = CurrentOrders(
        StoredTable(
            state_dir / ORDER_RUNS.name, ORDER_RUNS, Partitioning("run", INT)
        ).create()
    )
    process_available_batches(
        orders_df.select("*", delivered_ms()), state_dir / "progress", current.upsert
    )
    return current


def count_daily_orders(orders_df: DataFrame, state_dir: Folder) -> StoredTable:
    """Maintain the count of distinct orders per purchase date in ``state_dir``.

    Every snapshot repeats all earlier orders, so a watermark cannot safely evict deduplication state;
    the state store retains every order ID and purchase date pair.
    """
    table = StoredTable(state_dir / DAILY_ORDERS.name, DAILY_ORDERS).create()
    counts_df = (
        orders_df.select(
            "order_id", truncate_to_day("order_purchase_ts").alias("purchase_date")
        )
        .dropna()
        .dropDuplicates()
        .groupBy("purchase_date")
        .agg(F.count("*").alias("orders_cnt"))
    )
    process_available_batches(
        counts_df,
        state_dir / "progress",
        lambda df, _: table.replace(df),
        mode="complete",
    )
    return table


def _get_latest_order_state(df: DataFrame) -> DataFrame:
    ordering_columns = ["ingest_date", *_ARRIVAL_COLUMNS]
    return (
        df.groupBy("order_id")
        .agg(
            F.max_by(
                F.struct(*ORDERS.attributes, *ordering_columns),
                F.struct(*ordering_columns),
            ).alias("last"),
            F.min("first_ingest_date").alias("first_ingest_date"),
        )
        .select("order_id", "last.*", "first_ingest_date")
    )
