"""Loading the live feed batch by batch into order lines and daily rollup, all or nothing.

A load keeps four tables in one folder: the loaded order lines, the rejected rows, the
account of each batch, and the daily rollup over history and loaded lines. A step writes its
rows of all four below a name of its own and then creates one mark with that name. Only
marked steps count, so a stop anywhere leaves the tables as they were, and the next run does
the step again under another name.

The rollup is stored by month. Sales of a past day change its product's running total from
there on, so a step stores again the months from its earliest order day, and readers take
each month from the latest step that stored it whole. A product seen for the first time adds
its zero days to earlier months without storing them again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import feed, rollup
from orderlens.plans.rollup_jobs import ROLLUP_COLUMNS, ROLLUP_MONTH, ROLLUP_SCHEMA, rollup_in_one_pass
from orderlens.session import new_work_dir
from orderlens.sources import store, tables

ACCOUNT_SCHEMA = ("batch_id long, n_delivered long, n_rejected long, n_repeated long, n_loaded long, "
                  "loaded_sales decimal(28,2), first_order_day date")
LOADED = "loaded"
LINES, QUARANTINE, ACCOUNTS, ROLLUP = "order_lines", "quarantine", "accounts", "daily_rollup"
NEVER = dt.date(9999, 12, 1)


@dataclass(frozen=True)
class Step:
    """A whole step: its last batch, the first month it stored whole, the first month it added
    rows to, and the first and last order day of the rollup after it."""

    number: int
    last_batch: int
    whole_since: dt.date
    rows_since: dt.date
    first_day: dt.date
    last_day: dt.date
    name: str

    def label(self) -> str:
        return ".".join([f"{self.number:08d}", *[str(getattr(self, f.name)) for f in fields(self)[1:]]])

    @staticmethod
    def of(label: str) -> Step:
        number, batch, *days, name = label.split(".")
        return Step(int(number), int(batch), *map(dt.date.fromisoformat, days), name)

    @property
    def days(self) -> tuple[dt.date, dt.date] | None:
        return None if self.first_day == NEVER else (self.first_day, self.last_day)


def steps(spark: SparkSession, path: str) -> list[Step]:
    """The whole steps of the load at ``path`` in order, from one folder listing. The first one holds the history."""
    return [Step.of(label) for label in store.marks(spark, path, LOADED)]


def _read(spark: SparkSession, path: str, table: str, schema: str, done: list[Step]) -> DataFrame:
    if not done:
        return spark.createDataFrame([], f"{schema}, step string")
    rows = store.read_stored(spark, f"{path}/{table}", f"{schema}, step string")
    return rows.where(F.col("step").isin([s.name for s in done]))


def loaded_lines(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """The order lines that the load at ``path`` has added to ``lines``, in their columns."""
    schema = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
    return _read(spark, path, LINES, schema, steps(spark, path)[1:]).select(lines.columns)


def rejected_rows(spark: SparkSession, path: str, deliveries: DataFrame) -> DataFrame:
    """The rows of the feed that were rejected, each with the reason."""
    schema = ", ".join(f"{name} {kind}" for name, kind in deliveries.dtypes) + ", reason string"
    return _read(spark, path, QUARANTINE, schema, steps(spark, path)[1:]).drop("step")


def batch_accounts(spark: SparkSession, path: str) -> DataFrame:
    """One row per loaded batch: rows delivered, rejected, repeated and loaded."""
    return _read(spark, path, ACCOUNTS, ACCOUNT_SCHEMA, steps(spark, path)[1:]).drop("step")


def current_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The daily rollup over the order lines and all loaded rows.

    Each month is read from the latest step that stored it whole, and from later ones that
    added products; all other folders are pruned.
    """
    live, floor = [], NEVER
    for step in reversed(steps(spark, path)):
        if step.rows_since < floor:
            live.append((step, floor))
        floor = min(floor, step.whole_since)
    rows = _read(spark, path, ROLLUP, ROLLUP_SCHEMA, [s for s, _ in live])
    parts = [(F.col("step") == s.name) & (F.col(ROLLUP_MONTH) < F.lit(until)) for s, until in live]
    return rows.where(reduce(lambda a, b: a | b, parts, F.lit(False))).select(ROLLUP_COLUMNS)


def load_feed(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, calendar: DataFrame, path: str,
              batches_a_step: int = 30) -> None:
    """Loads all batches after the last loaded one into the load at ``path``, which is begun if it is new.

    A waiting backlog is taken ``batches_a_step`` batches at a time; the tables come out the same
    as with one. Rows that arrive for a batch after it was loaded are not seen.
    """
    if not steps(spark, path):
        first, last = rollup.order_day_bounds(lines)
        _finish(spark, path, Step(0, -1, NEVER, NEVER, first or NEVER, last or NEVER, _new_name()),
                rollup_in_one_pass(lines, calendar), first)
    last_batch = steps(spark, path)[-1].last_batch
    waiting = sorted(r[0] for r in deliveries.where(F.col("batch_id") > last_batch).select("batch_id").distinct().collect())
    for i in range(0, len(waiting), batches_a_step):
        batches = waiting[i:i + batches_a_step]
        _load_batches(spark, lines, deliveries.where(F.col("batch_id").between(batches[0], batches[-1])), calendar, path, batches[-1])


def _new_name() -> str:
    return f"s{uuid.uuid4().hex[:12]}"


def _load_batches(spark: SparkSession, lines: DataFrame, delivered: DataFrame, calendar: DataFrame, path: str, last_batch: int) -> None:
    previous = steps(spark, path)[-1]
    step = replace(previous, number=previous.number + 1, last_batch=last_batch, whole_since=NEVER, rows_since=NEVER, name=_new_name())
    store.create_table(feed.validate(delivered).where(~F.col("is_valid")).drop("is_valid"), f"{path}/{QUARANTINE}/step={step.name}")
    known = lines.select(feed.LINE_KEY).unionByName(loaded_lines(spark, path, lines).select(feed.LINE_KEY))
    fresh = feed.order_line_shape(feed.loadable_lines(delivered, known), "batch_id")
    store.create_table(store.with_all_columns(fresh, lines.schema, "batch_id"), f"{path}/{LINES}/step={step.name}")
    loaded = spark.read.parquet(f"{path}/{LINES}/step={step.name}")
    store.create_table(feed.batch_accounts(delivered, loaded), f"{path}/{ACCOUNTS}/step={step.name}")
    new_days = rollup.order_day_bounds(loaded)
    if new_days[0] is None:
        _finish(spark, path, step)
        return
    rows = rollup.revise_rollup(current_rollup(spark, path), previous.days, rollup.daily_sums(loaded), new_days, calendar)
    both = [*new_days, *(previous.days or [])]
    _finish(spark, path, replace(step, first_day=min(both), last_day=max(both)), rows,
            rollup.revised_since(previous.days, new_days))


def _finish(spark: SparkSession, path: str, step: Step, rows: DataFrame | None = None, since: dt.date | None = None) -> None:
    """Stores the rollup rows of a step, which are whole from the month of ``since`` on, and marks the step."""
    if rows is not None:
        folder = f"{path}/{ROLLUP}/step={step.name}"
        by_month = rows.withColumn(ROLLUP_MONTH, F.trunc("date_actual", "month")).hint("rebalance", F.col(ROLLUP_MONTH))
        store.create_table(by_month, folder, partition_by=[ROLLUP_MONTH])
        months = [dt.date.fromisoformat(m) for m in store.partition_values(spark, folder, ROLLUP_MONTH)]
        if months:
            step = replace(step, whole_since=since.replace(day=1), rows_since=months[0])
    store.mark(spark, path, LOADED, step.label())


def feed_batch_load(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Loads the feed into the load at ``path``, by default a new one, and returns the account of every batch."""
    path = path or new_work_dir(spark, "feed_load")
    load_feed(spark, tables.order_lines(spark, base_dir), tables.order_line_feed(spark, base_dir),
              tables.calendar_days(spark, base_dir), path)
    return batch_accounts(spark, path)
