"""Jobs that incrementally apply order updates to the stored order tables."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallymill.functions.money import exact_sum, money_sum, round_money
from tallymill.functions.times import date_literal
from tallymill.jobs.publishing import Tables
from tallymill.operators.membership import semi_join, anti_join
from tallymill.plans.orders.updates import (
    VERSION_COLUMNS,
    select_dated_amounts,
    get_latest_versions,
    compute_revenue_deltas,
)
from tallymill.sources.journal import STEP_COLUMN, Journal, KeyedTable
from tallymill.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    ORDER_UPDATES,
    RAW_ORDERS,
    record,
)
from tallymill.storage import join_path, materialize_table

_TREND_SCHEMA = record(
    order_date=DATE,
    revenue_before=DOUBLE,
    daily_revenue=DOUBLE,
    restated_by=DOUBLE,
    running_total=DOUBLE,
    in_extract=BOOLEAN,
    unrounded_before=DOUBLE,
    moved=DOUBLE,
    moved_rows=BIGINT,
)
# Internal state stored in each trend snapshot, used only to compute the next one.
_STATE_COLUMNS = ("in_extract", "unrounded_before", "moved", "moved_rows")


def apply_update_batches(
    raw_orders: DataFrame, updates: DataFrame, output: str
) -> Tables:
    """Run the daily incremental load of `update_history`, `current_orders` and `daily_trend`.

    `updates` only needs to contain the new batches. Updates missing from the history are appended to
    it, then the other two tables merge any history loads they have not processed, keeping all three
    consistent. The job is idempotent: a rerun writes nothing, and any later run completes an
    interrupted one.
    """
    spark = raw_orders.sparkSession
    history = UpdateHistory(spark, join_path(output, "update_history"))
    history.append(updates, complete_stored_days=True)

    orders = OrderTable(spark, join_path(output, "current_orders"))
    orders.create(raw_orders)
    orders.merge(*history.loads_after(orders.merged_load()))

    trend = DailyTrend(spark, join_path(output, "daily_trend"))
    trend.create(raw_orders)
    trend.refresh(raw_orders, *history.loads_after(trend.merged_load()))
    tables = {"update_history": history, "current_orders": orders, "daily_trend": trend}
    return {name: table.read() for name, table in tables.items()}


class _VersionedTable(KeyedTable):
    """A table of `detail_columns` keyed by order, where a newer version replaces all the order's rows."""

    def __init__(self, spark: SparkSession, path: str, detail_columns: Sequence[str]):
        fields = [
            ORDER_UPDATES[name]
            for name in ("order_id", *detail_columns, *VERSION_COLUMNS)
        ]
        super().__init__(
            spark, path, StructType([*fields, *record(load_no=BIGINT)]), ["order_id"]
        )
        self._details = detail_columns

    def merge(self, updates: DataFrame, load_no: int | None) -> None:
        """Upsert updates newer than their order's stored version. Write nothing if there are none."""
        if not (steps := self.steps()):
            raise ValueError("create the table before merging updates into it")
        incoming = materialize_table(
            get_latest_versions(updates, *self._details), "offered-versions"
        )
        stored = self.read(incoming.select("order_id")).filter(
            col("update_id").isNotNull()
        )
        versions = stored.select(
            "order_id", struct(*VERSION_COLUMNS).alias("stored_version")
        )
        is_newer = col("stored_version").isNull() | (
            struct(*VERSION_COLUMNS) > col("stored_version")
        )
        upserts = incoming.join(versions, "order_id", "left").filter(is_newer)
        if not upserts.isEmpty():
            self.write(upserts.withColumn("load_no", lit(load_no)), steps[-1] + 1)

    def merged_load(self) -> int:
        """Return the high-water mark of history loads known to be merged, or 0 if there are none."""
        return (
            self.written_in(max(self.steps(), default=0))
            .agg(F.max("load_no"))
            .first()[0]
            or 0
        )


class OrderTable:
    """The current orders: an extract, with every updated order replaced by its latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = _VersionedTable(spark, path, RAW_ORDERS.names[1:])

    def create(self, raw_orders: DataFrame) -> None:
        """Create the table from an extract, keeping duplicates. Do nothing if it already exists."""
        self._versions.create(raw_orders)

    def merge(self, updates: DataFrame, load_no: int | None = None) -> None:
        """Upsert only the updates that are newer than their order's stored version.

        `load_no` marks the history as merged up to and including that load.
        """
        self._versions.merge(updates, load_no)
        self._versions.fold_large_changes()

    def merged_load(self) -> int:
        """Return the `load_no` of the last merge that changed the table, or 0."""
        return self._versions.merged_load()

    def read(self) -> DataFrame:
        """Return all current orders with their source `update_id`, which is null for extract rows."""
        return self._versions.read().drop("changed_at", "load_no")


class UpdateHistory:
    """An append-only log of updates. A batch is all rows of one `batch_date` and is stored once."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path, ORDER_UPDATES)

    def append(self, updates: DataFrame, complete_stored_days: bool = False) -> None:
        """Append all rows of the new batches in `updates` as a single load.

        Batch dates that are already stored are skipped. With `complete_stored_days`, their updates are
        compared with the stored ones by `update_id`, and any missing ones are added to the load.
        """
        stored_days = map(dt.date.fromisoformat, self._journal.partitions("batch_date"))
        is_stored_day = col("batch_date").isin(
            [date_literal(day) for day in stored_days]
        )
        new_updates = updates.filter(~is_stored_day)
        redelivered = updates.filter(is_stored_day)
        if complete_stored_days and (
            days := redelivered.select("batch_date").distinct().collect()
        ):
            existing = self.read().filter(
                col("batch_date").isin([date_literal(day) for (day,) in days])
            )
            new_updates = new_updates.union(
                anti_join(redelivered, existing.select("update_id").distinct())
            )
        if not new_updates.isEmpty():
            load_no = max(self._journal.steps(), default=0) + 1
            self._journal.write(new_updates, load_no, partition_by=["batch_date"])

    def read(self) -> DataFrame:
        """Return all stored updates."""
        return self._journal.read()

    def loads_after(self, load_no: int) -> tuple[DataFrame, int]:
        """Return the updates loaded after `load_no`, and the latest load number."""
        newer_loads = [step for step in self._journal.steps() if step > load_no]
        return self._journal.read_steps(newer_loads).drop(STEP_COLUMN), max(
            newer_loads, default=load_no
        )

    def deliveries(self) -> DataFrame:
        """Count rows, distinct updates, distinct orders and late-arriving rows per batch and load."""
        updates = self._journal.read_steps(self._journal.steps())
        return updates.groupBy(
            "batch_date", col(STEP_COLUMN).cast("int").alias("load_no")
        ).agg(
            count("*").alias("row_count"),
            count_distinct("update_id").alias("update_count"),
            count_distinct("order_id").alias("order_count"),
            count_if(col("changed_at").cast("date") < col("batch_date")).alias(
                "late_rows"
            ),
        )


class DailyTrend:
    """Revenue per order date as first reported from an extract, and as restated by updates.

    The table has only one row per day, so each change writes a full snapshot. A separate versions
    table holds the timestamp and amount of each updated order. Snapshot N is derived from snapshot
    N - 1 and step N of that table, so a refresh only processes the orders in the incoming updates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._editions = Journal(spark, path, _TREND_SCHEMA)
        self._versions = _VersionedTable(
            spark, join_path(path, "versions"), ["order_ts", "amount"]
        )

    def create(self, raw_orders: DataFrame) -> None:
        """Write the initial snapshot from an extract. Do nothing if the table already exists."""
        self._versions.create(raw_orders.limit(0))
        if not self._editions.steps():
            baseline = select_dated_amounts(raw_orders).withColumnRenamed(
                "amount", "unrounded_before"
            )
            initial_state = {
                "in_extract": lit(True),
                "moved": lit(0.0),
                "moved_rows": lit(0),
            }
            self._editions.write(_restate_trend(baseline.withColumns(initial_state)), 0)

    def refresh(
        self, raw_orders: DataFrame, updates: DataFrame, load_no: int | None = None
    ) -> None:
        """Restate the days affected by `updates`. Previously applied updates can be omitted.

        `load_no` marks the history as merged up to and including that load.
        """
        if not (snapshot_steps := self._editions.steps()):
            raise ValueError("create the daily trend before refreshing it")
        self._versions.merge(updates, load_no)
        for step in range(snapshot_steps[-1] + 1, self._versions.steps()[-1] + 1):
            prev_state = self._editions.read_steps([step - 1]).select(
                "order_date", *_STATE_COLUMNS
            )
            entries = prev_state.unionByName(
                self._moves(raw_orders, step), allowMissingColumns=True
            )
            self._editions.write(_restate_trend(entries), step)

    def merged_load(self) -> int:
        """Return the `load_no` of the last refresh that applied a newer order version, or 0."""
        return self._versions.merged_load()

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._editions.read_steps(self._editions.steps()[-1:]).drop(
            STEP_COLUMN, *_STATE_COLUMNS
        )

    def _moves(self, raw_orders: DataFrame, step: int) -> DataFrame:
        """Compute a step's revenue deltas against each order's previous version, or else the extract."""
        incoming = self._versions.written_in(step)
        columns = ["order_id", "order_ts", "amount"]
        changed_ids = incoming.select("order_id")
        previous = materialize_table(
            self._versions.read(changed_ids, before=step).select(*columns), "replaced"
        )
        original = semi_join(
            raw_orders, changed_ids.join(previous, "order_id", "left_anti")
        )
        return compute_revenue_deltas(
            previous.union(original.select(*columns)), incoming
        )


def _restate_trend(entries: DataFrame) -> DataFrame:
    """Aggregate baseline revenue and later deltas (`moved`, `moved_rows`) into the daily trend."""
    daily_totals = entries.groupBy("order_date").agg(
        (count_if("in_extract") > 0).alias("in_extract"),
        zeroifnull(exact_sum(col("unrounded_before"))).alias("unrounded_before"),
        zeroifnull(exact_sum(col("moved"))).alias("moved"),
        F.sum("moved_rows").alias("moved_rows"),
    )
    baseline = col("unrounded_before")
    days_with_orders = daily_totals.filter(col("in_extract") | (col("moved_rows") > 0))
    return days_with_orders.withColumns(
        {
            "revenue_before": round_money(baseline),
            "daily_revenue": round_money(baseline + col("moved")),
        }
    ).withColumns(
        {
            "restated_by": round_money(col("daily_revenue") - col("revenue_before")),
            "running_total": money_sum(
                col("daily_revenue"), Window.orderBy("order_date")
            ),
        }
    )
