"""Costly steps that must run once, stay small or be shared out, however large the tables are."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll.operators import cleaning, contracts, models
from tillroll.plans import star_schema
from tillroll.streaming import arrivals

from fixtures import edge_raw


def counted(spark, df, column):
    """``df`` with a counter of the rows that are computed."""
    rows = spark.sparkContext.accumulator(0)

    def count(value):
        rows.add(1)
        return value

    return df.withColumn(column, F.udf(count, df.schema[column].dataType).asNondeterministic()(column)), rows


def made_up_sales(spark, customers=40):
    # Made-up sales: each customer buys in some of 24 months.
    return spark.range(customers * 24).where("(id * 7) % 11 < 6").select(
        F.concat(F.lit("C"), (F.col("id") / 24).cast("int")).alias("Customer_ID"),
        F.expr("timestamp_ntz'2024-01-05 00:00:00' + make_ym_interval(0, int(id % 24))").alias("Date"),
        F.lit(5).cast("decimal(18,2)").alias("Revenue"), F.lit(1).cast("decimal(18,2)").alias("Profit"))


def test_streams_keep_little_state_and_keep_it_on_disk(spark, scratch_dir):
    source, checkpoint = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "checkpoint")
    edge_raw(spark).write.parquet(source)
    stream = arrivals.read_arrivals(spark, source)
    assert arrivals.first_arrivals(stream, F.col("is_valid")).schema["first"].dataType.simpleString() == "boolean"
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    arrivals.start_clean_sales(stream, checkpoint, os.path.join(scratch_dir, "clean")).awaitTermination()
    assert spark.conf.get(provider) == before
    with open(os.path.join(checkpoint, "stream", "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    clean = cleaning.clean_sales(edge_raw(spark))
    assert arrivals.read_clean_sales(spark, os.path.join(scratch_dir, "clean"), clean.schema).exceptAll(clean).isEmpty()


def test_monthly_totals_read_earlier_customers_once(spark, scratch_dir, monkeypatch):
    # Made-up arrivals: the first file has no valid record, later ones bring new,
    # returning and re-sent sales, records without an ID, and customers with a null name.
    sales = [[("a", None, "2024-01-03", 1), ("b", "X", "no date", 1)],
             [("c", "X", "2024-01-03", 1), ("d", "Y", "2024-01-04", 2), ("e", "X", "2024-02-01", 1), (None, "Z", "2024-02-01", 3)],
             [("c", "W", "2024-01-03", 9), ("f", "X", "2024-01-09", 1), ("g", "W", "2024-01-09", 1), (None, "V", "2024-02-01", 3)],
             [("h", "Y", "2024-01-20", 1), ("i", "U", "2023-12-31", 1)]]
    reads, read_pairs = [], arrivals.read_pairs
    monkeypatch.setattr(arrivals, "read_pairs", lambda *args: reads.append(args) or read_pairs(*args))
    source, state = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")

    def run():
        arrivals.start_monthly_totals(arrivals.read_arrivals(spark, source), state).awaitTermination()
        return {r.Month: (r.Transactions, r.Active_Customers, int(r.Revenue)) for r in arrivals.monthly_totals(spark, state).collect()}

    for i, part in enumerate(sales):
        spark.createDataFrame([(10 * i + j, t, date, c, "East", "P", n, 10.0, 4.0, None) for j, (t, c, date, n) in enumerate(part)],
                              arrivals.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        totals = run()
    want = {"2023-12": (1, 1, 10), "2024-01": (5, 3, 60), "2024-02": (2, 2, 40)}
    assert totals == want
    assert len(reads) == 3     # once for each micro-batch after the first, none for the result
    # A stop before the last micro-batch was recorded: it runs again and changes nothing.
    for name in ("3", ".3.crc"):
        os.remove(os.path.join(state, "checkpoint", "stream", "commits", name))
    assert run() == want


def test_churn_model_computes_its_features_once(spark):
    sales = made_up_sales(spark).cache()
    watched, rows = counted(spark, sales, "Customer_ID")
    assert models.churn_propensity_model(watched).count() > 0
    assert rows.value <= sales.count()


def test_contract_terms_are_a_row_each_and_periods_may_be_long(spark):
    terms = spark.sql("select 1L contract_id, 'A' Customer_ID, date'2015-01-10' start_date, cast(null as date) end_date "
                      "union all select 2L, 'B', date'2015-01-01', date'2020-03-01'")
    sales = spark.sql("select 'B' Customer_ID, timestamp_ntz'2020-04-09 00:00:00' Date "
                      "union all select 'A', timestamp_ntz'2020-02-01 00:00:00' union all select 'A', timestamp_ntz'1999-02-01 00:00:00'")
    assert contracts.contract_spans(terms, 2023 * 12, 2023 * 12 + 35).count() == 1
    rows = {r.Month: tuple(r)[1:5] + tuple(r)[6:] for r in contracts.contract_churn(terms, sales, "2015-01", "2025-12").collect()}
    assert len(rows) == 131
    assert rows["2020-02"] == (2, 2, 0, 0, 1, 0)
    assert rows["2020-03"] == (2, 2, 0, 0, 2, 0)
    assert rows["2020-04"] == (2, 1, 1, 0, 1, 1)
    assert rows["2025-12"] == (1, 1, 0, 0, 1, 0)


def test_sales_of_a_large_customer_are_shared_out(spark, monkeypatch):
    # Made-up sales, nearly all of one customer.
    sales = spark.range(200_000).select(
        F.col("id").alias("ingest_seq"), F.when(F.col("id") % 50 > 0, "big").otherwise(F.col("id").cast("string")).alias("Customer_ID"),
        F.lit("2024-01-05").cast("timestamp_ntz").alias("Date"), F.sha2(F.col("id").cast("string"), 256).alias("Product"))
    account = sales.select("Customer_ID").distinct().select(
        "Customer_ID", F.xxhash64("Customer_ID").alias("account_key"), F.lit(None).cast("timestamp").alias("account_from"))
    monkeypatch.setattr(star_schema, "join_dimension", lambda facts, dim, on: facts.join(dim.hint("merge"), on))
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        placed = star_schema.account_at_sale(sales.repartition(20), account)
        assert len(placed.collect()) == 200_000
        assert "skew=true" in placed._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
