"""Structured Streaming jobs over the raw zone.

Monthly files land in the raw zone (``source_month=YYYY-MM`` folders).  A file
stream notices new files in any order and tells which months they belong to;
each of these months is then worked on as a whole, and its part of the output is
replaced.  This makes every job safe to repeat:

* a month that lands again, with or without changes, is counted once;
* an old month may arrive late, and files of several months may interleave;
* a job stopped at any point and started again with the same folders neither
  loses nor repeats rows;
* no job keeps rows as state.

The jobs run with ``availableNow`` by default (drain what has landed, then
stop), which suits a scheduled run; pass ``processingTime`` to run continuously.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.joins import bounded_broadcast
from tripyard.functions.money import MONEY, cents
from tripyard.functions.timecols import hour_start, month_start
from tripyard.operators.cleaning import clean_trips
from tripyard.operators.conform import conform_trips, numbered_trips
from tripyard.operators.constraints import is_orphan, prepare_parent_keys, with_missing_parent_flags
from tripyard.schema import FACT_NAMES, MONTH_COLUMN, RAW_NAMES_WITH_MONTH, RAW_SCHEMA
from tripyard.session import Staged
from tripyard.sources import fs, lake
from tripyard.sources.warehouse import Warehouse


def stream_months(
    spark: SparkSession,
    raw_root: str,
    checkpoint: str,
    load: Callable[[DataFrame, str, int], None],
    finish: Callable[[], None] | None = None,
    processing_time: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Call ``load(rows, month, epoch)`` with all rows of every month that has new files, in
    month order, then ``finish()``.

    Only the month of the new files is read from the stream, which takes no data
    pages.  ``load`` must replace what it wrote for the month before.  Files that a
    newer landing has replaced in the meantime are passed over; the newer ones
    follow in the next micro-batch.
    """
    new_files = spark.readStream.schema(RAW_SCHEMA).option("ignoreMissingFiles", "true").parquet(raw_root)

    def run(batch: DataFrame, epoch: int) -> None:
        months = sorted(r[0] for r in batch.distinct().collect())
        for month in months:
            rows = spark.read.schema(RAW_SCHEMA).option("basePath", raw_root).parquet(lake.month_path(raw_root, month))
            load(rows.select(*RAW_NAMES_WITH_MONTH), month, epoch)
        if months and finish:
            finish()

    writer = new_files.select(MONTH_COLUMN).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if wait:
        query.awaitTermination()
    return query


# -- row streams ------------------------------------------------------------------------
def stream_clean_trips(
    spark: SparkSession, raw_root: str, clean_root: str, checkpoint: str, processing_time: str | None = None, wait: bool = True
) -> StreamingQuery:
    """Clean every month as it arrives, into a clean zone with one folder per month."""

    def load(rows: DataFrame, month: str, _epoch: int) -> None:
        lake.write_month(clean_trips(rows), clean_root, month)

    return stream_months(spark, raw_root, checkpoint, load, None, processing_time, wait)


def read_stream_zone(spark: SparkSession, root: str) -> DataFrame:
    """A zone written by a row stream."""
    return spark.read.schema(RAW_SCHEMA).parquet(root).select(*RAW_NAMES_WITH_MONTH)


def stream_dedupe_trips(
    spark: SparkSession, raw_root: str, out_root: str, checkpoint: str, processing_time: str | None = None, wait: bool = True
) -> StreamingQuery:
    """Each distinct raw row once, however many files repeat it.

    The month is part of a row, so repeats never span months and each month is
    deduplicated by itself.  Spark treats all NaN as equal, and -0.0 as 0.0.
    """

    def load(rows: DataFrame, month: str, _epoch: int) -> None:
        lake.write_month(rows.distinct(), out_root, month)

    return stream_months(spark, raw_root, checkpoint, load, None, processing_time, wait)


# -- aggregate streams -------------------------------------------------------------------
def _stream_totals(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    checkpoint: str,
    by_month: Callable[[DataFrame], DataFrame],
    over_months: Callable[[DataFrame], DataFrame],
    processing_time: str | None,
    wait: bool,
) -> StreamingQuery:
    """Keep one small aggregate per month beside the checkpoint and their total at ``out_root``."""
    parts = f"{checkpoint.rstrip('/')}/months"

    def load(rows: DataFrame, month: str, _epoch: int) -> None:
        lake.write_month(by_month(clean_trips(rows)), parts, month)

    def finish() -> None:
        over_months(lake.read_zone(spark, parts)).write.mode("overwrite").parquet(out_root)

    return stream_months(spark, raw_root, checkpoint, load, finish, processing_time, wait)


def stream_running_revenue_by_vendor(
    spark: SparkSession, raw_root: str, out_root: str, checkpoint: str, processing_time: str | None = None, wait: bool = True
) -> StreamingQuery:
    """Running clean-trip count and revenue (exact cents) per vendor."""

    def by_month(trips: DataFrame) -> DataFrame:
        revenue = F.sum(cents("total_amount")).cast(MONEY)
        return trips.groupBy(F.col("VendorID").alias("vendor_id")).agg(F.count("*").alias("trips"), revenue.alias("total_amount_sum"))

    def over_months(parts: DataFrame) -> DataFrame:
        revenue = F.sum("total_amount_sum").cast(MONEY)
        return parts.groupBy("vendor_id").agg(F.sum("trips").alias("trips"), revenue.alias("total_amount_sum"))

    return _stream_totals(spark, raw_root, out_root, checkpoint, by_month, over_months, processing_time, wait)


def stream_zone_last_seen(
    spark: SparkSession, raw_root: str, out_root: str, checkpoint: str, processing_time: str | None = None, wait: bool = True
) -> StreamingQuery:
    """Per pickup zone, clean pickups so far and the latest pickup time, whatever the arrival order."""

    def by_month(trips: DataFrame) -> DataFrame:
        return trips.groupBy("PULocationID").agg(F.count("*").alias("pickups"), F.max("tpep_pickup_datetime").alias("last_pickup"))

    def over_months(parts: DataFrame) -> DataFrame:
        return parts.groupBy("PULocationID").agg(F.sum("pickups").alias("pickups"), F.max("last_pickup").alias("last_pickup"))

    return _stream_totals(spark, raw_root, out_root, checkpoint, by_month, over_months, processing_time, wait)


def stream_hourly_pickups_by_borough(
    spark: SparkSession,
    raw_root: str,
    zone_labels: DataFrame,
    out_root: str,
    checkpoint: str,
    processing_time: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Event-time hourly clean pickups per borough, one folder per file month.

    Rows of a file may belong to another month; ``hourly_pickups_in_span`` adds them up
    and cuts the result to the months delivered.
    """
    labels = bounded_broadcast(
        zone_labels.select(F.col("LocationID").alias("PULocationID"), F.col("borough").alias("pickup_borough"))
    )

    def load(rows: DataFrame, month: str, _epoch: int) -> None:
        hour = hour_start("tpep_pickup_datetime").alias("window_start")
        counts = clean_trips(rows).groupBy(hour, "PULocationID").agg(F.count("*").alias("trips"))
        named = counts.join(labels, "PULocationID", "left").groupBy("window_start", "pickup_borough")
        lake.write_month(named.agg(F.sum("trips").alias("trips")), out_root, month)

    return stream_months(spark, raw_root, checkpoint, load, None, processing_time, wait)


def hourly_pickups_in_span(spark: SparkSession, out_root: str) -> DataFrame:
    """Hourly counts from the first day of the smallest delivered month to the end of the
    largest; a month without clean trips is delivered, too."""
    months = lake.zone_months(spark, out_root)
    first, last = month_start(F.lit(months[0])), month_start(F.lit(months[-1]))
    day = F.to_date("window_start")
    return (
        lake.read_zone(spark, out_root)
        .where((day >= first) & (day < F.add_months(last, 1)))
        .groupBy("window_start", "pickup_borough")
        .agg(F.sum("trips").alias("trips"))
    )


# -- fact append --------------------------------------------------------------------------
def stream_fact_append(
    spark: SparkSession,
    raw_root: str,
    warehouse: Warehouse,
    references: list[tuple[str, DataFrame, str]],
    quarantine_root: str,
    checkpoint: str,
    processing_time: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Append clean, conformed, non-orphan trips to the fact with new consecutive ids.

    A month becomes the warehouse batch ``stream-<id>-<month>``; the id is kept beside
    the stream's checkpoint, so streams with other checkpoints never share a batch.
    A month that lands again replaces its batch, and its trips get new ids after the
    largest one ever given.  A micro-batch repeated after a stop leaves finished months as they
    are and rewrites a half-written one.  Orphans go to the quarantine zone under the
    same name.
    """
    cols = [c for c, _, _ in references]
    parents = prepare_parent_keys(references)
    id_file = f"{checkpoint.rstrip('/')}/stream-id"
    stream_id = fs.read_text(spark, id_file)
    if not stream_id:
        stream_id = uuid.uuid4().hex[:12]
        fs.write_text(spark, id_file, stream_id)

    def load(rows: DataFrame, month: str, epoch: int) -> None:
        name = f"stream-{stream_id}-{month}"
        delivery = f"epoch-{epoch}"
        if any((b.name, b.delivery) == (name, delivery) for b in warehouse.current("trips")):
            return
        failed = F.filter(F.array(*[F.when(F.col(f"missing_{c}"), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        # Staged, the month is cleaned and matched with its parents once for all that follows.
        with Staged(with_missing_parent_flags(conform_trips(clean_trips(rows)), parents, prepared=True), "month") as flagged:
            orphans = flagged.where(is_orphan(cols)).select(*FACT_NAMES, failed.alias("failed_keys"))
            lake.overwrite_parquet(orphans, f"{quarantine_root.rstrip('/')}/batch={name}")
            loadable = flagged.where(~is_orphan(cols)).select(*FACT_NAMES)
            start = warehouse.next_trip_id()
            with numbered_trips(loadable, start) as (numbered, count):
                folder = warehouse.write_batch("trips", numbered, name, delivery)
        warehouse.mark_max_id(folder, start + count - 1 if count else None)

    return stream_months(spark, raw_root, checkpoint, load, None, processing_time, wait)
