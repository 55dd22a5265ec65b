"""Structured Streaming over arriving raw transaction records.

The first-arrival state lives in Spark's checkpointed state store: a
streaming aggregation keyed by Transaction_ID (every null ID is one key)
keeps, per ID, what the output needs of its first record (``min_by`` on
``ingest_seq``) and the times of the first and the latest micro-batch that held it.  In update mode each
micro-batch emits the IDs it touched; an ID is new exactly when the two times
are equal.  The time belongs to the micro-batch and is the same when that is
run again, so files may arrive in any order.  Of copies in different
micro-batches the one processed first is judged.

Every output is written under its batch id with dynamic partition
overwrite, so a batch replayed after a failure rewrites the same files and a
restart from the checkpoint neither loses nor repeats rows.  No Python runs
per record or per key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tillroll.functions.calendar import floor_div, wall_clock_micros
from tillroll.functions.frames import one_row
from tillroll.functions.numeric import decimal_sum, money
from tillroll.operators import cleaning
from tillroll.schema import CLEAN_COLUMNS, MONEY

RAW_SCHEMA = StructType([
    StructField("ingest_seq", LongType()),
    StructField("Transaction_ID", StringType()),
    StructField("Date", StringType()),
    StructField("Customer_ID", StringType()),
    StructField("Region", StringType()),
    StructField("Product", StringType()),
    StructField("Quantity", LongType()),
    StructField("Unit_Price", DoubleType()),
    StructField("Unit_Cost", DoubleType()),
    StructField("loaded_at", TimestampType()),
])


# The state has an entry for every ID ever seen.  RocksDB keeps it on disk, within
# a fixed share of memory, and saves what a micro-batch changed instead of all of it.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside use :data:`STATE_STORE`, unless the session names a
    provider of its own.  The session's settings are the same afterwards."""
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    earlier = {name: spark.conf.get(name, None) for name in STATE_STORE}
    use = earlier["spark.sql.streaming.stateStore.providerClass"] in (None, default)
    try:
        for name, value in STATE_STORE.items() if use else ():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items() if use else ():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def first_arrivals(raw_stream: DataFrame, kept: Column | None = None) -> DataFrame:
    """Per Transaction_ID: ``kept`` of its first record (all columns by default), as
    ``first``, and the times of the first and the latest micro-batch with the ID,
    in the state store (emit in update mode).  ``kept`` may use the rule flags."""
    key = F.coalesce(F.concat(F.lit("="), F.col("Transaction_ID")), F.lit("null"))
    cols = RAW_SCHEMA.fieldNames()
    records = raw_stream.select(*cols)
    if kept is not None:
        records = cleaning.with_rule_flags(records)
    kept = F.struct(*cols) if kept is None else kept
    return (records.select("ingest_seq", kept.alias("_kept"), key.alias("_key"), F.current_timestamp().alias("_batch_time"))
            .groupBy("_key")
            .agg(F.min_by("_kept", "ingest_seq").alias("first"),
                 F.min("_batch_time").alias("first_batch"), F.max("_batch_time").alias("last_batch")))


def _write_batch_partition(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(path))


def new_first_records(updated: DataFrame) -> DataFrame:
    """What is kept of the first records of the IDs that are new in a micro-batch
    of :func:`first_arrivals`."""
    return updated.where("first_batch = last_batch").select("first")


def accepted_rows(first_records: DataFrame) -> DataFrame:
    """Clean fact rows: first records that pass the cleaning rules."""
    return cleaning.enrich(cleaning.with_rule_flags(first_records)).select(*CLEAN_COLUMNS)


def read_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw records arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _start(raw_stream: DataFrame, checkpoint_dir: str, handle, available_now: bool, kept: Column | None = None):
    """Run ``handle(new_first_records, batch_id)`` per micro-batch."""
    def each_batch(updated: DataFrame, batch_id: int) -> None:
        handle(new_first_records(updated), batch_id)

    writer = (first_arrivals(raw_stream, kept).writeStream.outputMode("update")
              .foreachBatch(each_batch)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "stream")))
    with state_on_disk(raw_stream.sparkSession):
        return _trigger(writer, available_now).start()


def start_clean_sales(raw_stream: DataFrame, checkpoint_dir: str, sink_dir: str,
                      available_now: bool = True):
    """Append accepted rows to ``sink_dir`` exactly once, one partition per
    micro-batch; read the sink with :func:`read_clean_sales`."""
    def handle(firsts: DataFrame, batch_id: int) -> None:
        _write_batch_partition(accepted_rows(firsts.select("first.*")), sink_dir, batch_id)
    return _start(raw_stream, checkpoint_dir, handle, available_now)


def read_clean_sales(spark: SparkSession, sink_dir: str, clean_schema: StructType) -> DataFrame:
    schema = StructType(list(clean_schema.fields)).add("batch_id", "long")
    return spark.read.schema(schema).parquet(sink_dir).select(*CLEAN_COLUMNS)


def start_validation_counts(raw_stream: DataFrame, checkpoint_dir: str, counts_dir: str,
                            available_now: bool = True):
    """Keep the validation counters current.

    Per-record counters need no state: a stateless query writes each
    micro-batch's counts under its batch id.  The ID counts (distinct IDs and
    accepted first records) come from the first-arrival state, which holds for
    each ID only whether its first record is valid.
    :func:`read_validation_counts` adds the parts up.
    """
    def handle(firsts: DataFrame, batch_id: int) -> None:
        part = firsts.agg(F.count(F.lit(1)).alias("ids"), F.count_if("first").alias("clean_rows"))
        _write_batch_partition(part, os.path.join(counts_dir, "ids"), batch_id)

    def records(batch: DataFrame, batch_id: int) -> None:
        def number(c):
            return F.when(~F.isnan(F.col(c)), F.col(c))
        part = batch.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("Region").isNull()).alias("missing_regions_imputed"),
            F.count_if(F.coalesce(number("Quantity") <= 0, F.lit(False))).alias("invalid_quantity_rows"),
            F.count_if(F.coalesce(number("Unit_Price") <= 0, F.lit(False))).alias("invalid_price_rows"))
        _write_batch_partition(part, os.path.join(counts_dir, "records"), batch_id)

    record_query = _trigger(
        raw_stream.writeStream.foreachBatch(records)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "records")), available_now).start()
    id_query = _start(raw_stream, os.path.join(checkpoint_dir, "ids"), handle, available_now, kept=F.col("is_valid"))
    return [record_query, id_query]


VALIDATION_COLUMNS = ("raw_rows", "duplicate_transaction_ids", "missing_regions_imputed",
                      "invalid_quantity_rows", "invalid_price_rows", "clean_rows", "rows_removed")


def read_validation_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    records = spark.read.schema(
        "raw_rows long, missing_regions_imputed long, invalid_quantity_rows long, "
        "invalid_price_rows long, batch_id long").parquet(os.path.join(counts_dir, "records"))
    ids = spark.read.schema("ids long, clean_rows long, batch_id long").parquet(
        os.path.join(counts_dir, "ids"))
    rec = records.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (
        "raw_rows", "missing_regions_imputed", "invalid_quantity_rows", "invalid_price_rows")])
    idt = ids.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("ids", "clean_rows")])
    total = one_row(rec, idt)
    return total.select(
        "raw_rows", (F.col("raw_rows") - F.col("ids")).alias("duplicate_transaction_ids"),
        "missing_regions_imputed", "invalid_quantity_rows", "invalid_price_rows", "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("rows_removed"))


# What the rules and the monthly totals read of a record.
MONTHLY_INPUT = ("Date", "Customer_ID", "Region", "Quantity", "Unit_Price", "Unit_Cost")

MONTHLY_TOTALS = StructType([
    StructField("Month", StringType()),
    StructField("Transactions", LongType()),
    StructField("Active_Customers", LongType()),
    StructField("Revenue", MONEY),
    StructField("Cost", MONEY),
    StructField("Profit", MONEY),
])


def start_monthly_totals(raw_stream: DataFrame, state_dir: str, available_now: bool = True):
    """Monthly transactions, distinct customers and money from the arriving
    records, late ones included.

    Each micro-batch writes, under its batch id, its per-month sums, a snapshot
    of the months it changed and the (month, customer) pairs not seen in
    earlier batches.  Pairs are pre-aggregated per batch, so the exact distinct
    count never needs the individual transactions again, and they lie in folders
    by month, so a micro-batch reads those of its own months only.  It reads them
    once, to find its new pairs, and adds their number to the customers of each
    month's snapshot before it.
    """
    sums_dir = os.path.join(state_dir, "sums")
    pairs_dir = os.path.join(state_dir, "pairs")
    updates_dir = os.path.join(state_dir, "updates")
    spark = raw_stream.sparkSession

    def handle(firsts: DataFrame, batch_id: int) -> None:
        rows = (cleaning.enrich(cleaning.with_rule_flags(firsts.select("first.*")))
                .select("Month", "Customer_ID", "Revenue", "Cost", "Profit").persist())
        cached = [rows]
        try:
            sums = rows.groupBy("Month").agg(
                F.count(F.lit(1)).alias("transactions"), F.sum("Revenue").alias("revenue"),
                F.sum("Cost").alias("cost"), F.sum("Profit").alias("profit"))
            _write_batch_partition(sums, sums_dir, batch_id)
            months = [r.Month for r in sums.select("Month").collect()]     # bounded by the calendar
            pairs = rows.select("Month", "Customer_ID").distinct()
            if batch_id > 0:
                earlier = read_pairs(spark, state_dir, months).where(F.col("batch_id") < batch_id)
                pairs = pairs.join(earlier.select("Month", "Customer_ID"), ["Month", "Customer_ID"], "left_anti")
            pairs = pairs.persist(StorageLevel.DISK_ONLY)
            cached.append(pairs)
            customers = pairs.groupBy("Month").agg(F.count(F.lit(1)).alias("Active_Customers"))
            if batch_id > 0:
                before = monthly_totals(spark, state_dir, before_batch=batch_id).where(F.col("Month").isin(months))
                customers = (customers.unionByName(before.select("Month", "Active_Customers"))
                             .groupBy("Month").agg(F.sum("Active_Customers").alias("Active_Customers")))
            snapshot = _money_totals(spark, sums_dir, batch_id, months).join(customers, "Month", "left")
            _write_batch_partition(snapshot.select(*MONTHLY_TOTALS.fieldNames()), updates_dir, batch_id)
            # Last, as a write drops what is cached from the same folder.
            _write_batch_partition(pairs, pairs_dir, batch_id, by=["Month"])
        finally:
            for df in cached:
                df.unpersist()

    return _start(raw_stream, os.path.join(state_dir, "checkpoint"), handle, available_now, kept=F.struct(*MONTHLY_INPUT))


def read_pairs(spark: SparkSession, state_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """The (month, customer) pairs of all batches, or those of ``months`` only."""
    pairs = spark.read.schema("Customer_ID string, Month string, batch_id long").parquet(os.path.join(state_dir, "pairs"))
    return pairs if months is None else pairs.where(F.col("Month").isin(list(months)))


def _money_totals(spark: SparkSession, sums_dir: str, upto_batch: int, months: Sequence[str]) -> DataFrame:
    """Transactions and money of ``months`` from the sums of the batches so far."""
    sums = spark.read.schema(
        "Month string, transactions long, revenue decimal(28,2), cost decimal(28,2), "
        "profit decimal(28,2), batch_id long").parquet(sums_dir)
    return (sums.where((F.col("batch_id") <= upto_batch) & F.col("Month").isin(list(months)))
            .groupBy("Month").agg(
                F.sum("transactions").cast("long").alias("Transactions"),
                decimal_sum("revenue").alias("Revenue"), decimal_sum("cost").alias("Cost"),
                decimal_sum("profit").alias("Profit")))


def monthly_totals(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """Current totals: each month's latest snapshot, or its latest of the batches
    before ``before_batch``."""
    updates = (spark.read.schema(StructType(list(MONTHLY_TOTALS)).add("batch_id", "long"))
               .parquet(os.path.join(state_dir, "updates")))
    if before_batch is not None:
        updates = updates.where(F.col("batch_id") < before_batch)
    return (updates.groupBy("Month").agg(F.max_by(F.struct(*MONTHLY_TOTALS.fieldNames()), "batch_id").alias("latest"))
            .select("latest.*"))


def daily_revenue_with_watermark(raw_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily revenue of valid records in event-time windows of one day.

    Copies of a Transaction_ID arriving within the lateness bound of each
    other count once.  A day is finalized and emitted once the watermark (latest sale time seen
    minus ``lateness``) passes its end; records for a finalized day are
    dropped.  Records whose sale time is after their receipt time are
    impossible and left out, so a mistyped future year cannot push the
    watermark ahead of real time.
    """
    flagged = cleaning.with_rule_flags(raw_stream.select(*RAW_SCHEMA.fieldNames()))
    event_micros = wall_clock_micros("_ts")
    valid = (flagged.where(F.col("is_valid") & (event_micros <= F.unix_micros("loaded_at")))
             .withColumn("event_time", F.timestamp_micros(event_micros))
             .withColumn("revenue", money(F.col("Quantity") * F.col("_price"))))
    # A re-sent copy of a transaction seen within the lateness bound is
    # dropped before it can be counted twice.
    return (valid.withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["Transaction_ID"])
            .groupBy(F.window("event_time", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("revenue").alias("revenue"))
            .select(F.date_from_unix_date(floor_div(F.unix_micros("w.start"), 86_400_000_000)
                                          .cast("int")).alias("day"), "transactions",
                    F.col("revenue").cast("decimal(18,2)").alias("revenue")))


def start_daily_revenue(raw_stream: DataFrame, checkpoint_dir: str, sink_dir: str,
                        lateness: str = "3 days", available_now: bool = True):
    rows = daily_revenue_with_watermark(raw_stream, lateness)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    return _trigger(writer, available_now).start()

