"""Validation, deduplication and enrichment of raw transaction records.

Rules, applied to every raw table the same way:

* The record with the smallest arrival order (``ingest_seq``) of each
  ``Transaction_ID`` is judged; later copies are dropped even when the first
  one fails a rule.  IDs compare exactly and all null IDs form one group.
* The judged record is kept only when its date is a real calendar date in
  ``yyyy-MM-dd[ HH:mm:ss]`` form, it has a customer, a quantity above zero, a
  price above zero and a cost of zero or more.  Null and NaN fail a rule.
* Prices and costs are taken at cents; a null region becomes ``Unknown``;
  revenue, cost and profit are exact decimals; ``Month`` is ``yyyy-MM``.

Deduplication is a ``row_number() == 1`` window, which Spark plans as a
partial top-1 per key *before* the shuffle and a final one after it, so a hot
key (or every null ID) collapses to one row per input partition and cannot
pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

from tillroll.functions.calendar import floor_div, month_index, month_label, parse_sale_date
from tillroll.functions.numeric import money, pct, to_cents
from tillroll.schema import BUSINESS_COLUMNS, CLEAN_COLUMNS, ORDER_COLUMN, UNKNOWN_REGION


def require_columns(df: DataFrame, names=BUSINESS_COLUMNS) -> DataFrame:
    """Fail before any row is read when a required column is missing.

    The error names the missing columns in sorted order; names are
    case-sensitive.  Extra columns are allowed.
    """
    present = set(df.columns)
    missing = sorted(n for n in names if n not in present)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def schema_check(spark: SparkSession, df: DataFrame, names=BUSINESS_COLUMNS) -> DataFrame:
    """One row per required column: whether it is present and its type.

    Uses only the schema, so no rows are read.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(n, n in types, types.get(n)) for n in names]
    schema = StructType([
        StructField("column_name", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("found_type", StringType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def _sale_timestamp(df: DataFrame, name: str = "Date") -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return parse_sale_date(F.col(name))
    if isinstance(dtype, (TimestampNTZType, DateType)):
        return F.col(name).cast("timestamp_ntz")
    if isinstance(dtype, TimestampType):
        # wall-clock of an instant in the session zone
        return F.col(name).cast("timestamp_ntz")
    raise TypeError(f"unsupported type for {name}: {dtype.simpleString()}")


def _number(c: str) -> Column:
    """A numeric column with NaN turned into null."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def with_rule_flags(df: DataFrame) -> DataFrame:
    """Add the parsed values and one boolean per value rule.

    Added columns: ``_ts``, ``_price``, ``_cost`` and ``date_ok``,
    ``customer_ok``, ``quantity_ok``, ``price_ok``, ``cost_ok``, ``is_valid``.
    """
    out = df.withColumns({
        "_ts": _sale_timestamp(df),
        "_price": to_cents("Unit_Price"),
        "_cost": to_cents("Unit_Cost"),
    })
    out = out.withColumns({
        "date_ok": F.coalesce(F.col("_ts").isNotNull(), F.lit(False)),
        "customer_ok": F.col("Customer_ID").isNotNull(),
        "quantity_ok": F.coalesce(_number("Quantity") > 0, F.lit(False)),
        "price_ok": F.coalesce(F.col("_price") > 0, F.lit(False)),
        "cost_ok": F.coalesce(F.col("_cost") >= 0, F.lit(False)),
    })
    return out.withColumn(
        "is_valid",
        F.col("date_ok") & F.col("customer_ok") & F.col("quantity_ok")
        & F.col("price_ok") & F.col("cost_ok"))


RULE_FLAGS = ("date_ok", "customer_ok", "quantity_ok", "price_ok", "cost_ok", "is_valid")
_HELPERS = ("_ts", "_price", "_cost")


def first_per_key(df: DataFrame, key: str = "Transaction_ID",
                  order=(ORDER_COLUMN,)) -> DataFrame:
    """The first record of each key in arrival order; null keys form one group."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def enrich(judged: DataFrame) -> DataFrame:
    """Keep valid judged records and derive the clean columns.

    Expects the columns added by :func:`with_rule_flags`.
    """
    qty = F.col("Quantity").cast("long")
    revenue = money(qty * F.col("_price"))
    cost = money(qty * F.col("_cost"))
    out = (judged.where("is_valid")
           .withColumns({
               "Date": F.col("_ts"),
               "Region": F.coalesce(F.col("Region"), F.lit(UNKNOWN_REGION)),
               "Quantity": qty,
               "Unit_Price": F.col("_price"),
               "Unit_Cost": F.col("_cost"),
               "Revenue": revenue,
               "Cost": cost,
           })
           .withColumn("Profit", money(F.col("Revenue") - F.col("Cost")))
           .withColumn("Month", month_label("Date")))
    return out.drop(*RULE_FLAGS, *_HELPERS)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Validated, deduplicated and enriched point-of-sale facts.

    One row per accepted transaction, columns as :data:`CLEAN_COLUMNS`
    followed by any extra input columns.  The input is not changed.
    """
    require_columns(raw)
    judged = with_rule_flags(first_per_key(raw))
    out = enrich(judged)
    lead = [c for c in CLEAN_COLUMNS if c in out.columns]
    return out.select(*lead, *[c for c in out.columns if c not in lead])


def with_month_index(sales: DataFrame) -> DataFrame:
    """Add ``m``, the integer calendar month of ``Date``."""
    return sales.withColumn("m", month_index("Date"))


def record_flags(raw: DataFrame) -> DataFrame:
    """Every raw record with ``is_first`` and the value-rule flags.

    ``is_first`` comes from joining the first record of each ID back on the
    unique arrival number, a key with no hot values, instead of ranking all
    copies of an ID inside one task.
    """
    firsts = (first_per_key(raw.select("Transaction_ID", ORDER_COLUMN))
              .select(ORDER_COLUMN, F.lit(True).alias("is_first")))
    flagged = raw.join(firsts, ORDER_COLUMN, "left").withColumn(
        "is_first", F.coalesce("is_first", F.lit(False)))
    return with_rule_flags(flagged)


def validation_report(raw: DataFrame) -> DataFrame:
    """Defect counters of the raw table and the rows cleaning keeps, as one row.

    Counters describe raw records and may overlap; null and NaN count as
    neither an invalid quantity nor an invalid price.

    One pass: records collapse to one row per Transaction_ID, before the
    shuffle already, with their counters and whether the first copy is valid.
    """
    require_columns(raw)
    arrival = F.coalesce(F.col(ORDER_COLUMN), F.lit((1 << 63) - 1))
    per_id = with_rule_flags(raw).groupBy("Transaction_ID").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by("is_valid", arrival).alias("kept"),
        F.count_if(F.col("Region").isNull()).alias("regions"),
        F.count_if(F.coalesce(_number("Quantity") <= 0, F.lit(False))).alias("quantities"),
        F.count_if(F.coalesce(_number("Unit_Price") <= 0, F.lit(False))).alias("prices"))

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0))

    return per_id.agg(
        total("records").alias("raw_rows"),
        (total("records") - F.count(F.lit(1))).alias("duplicate_transaction_ids"),
        total("regions").alias("missing_regions_imputed"),
        total("quantities").alias("invalid_quantity_rows"),
        total("prices").alias("invalid_price_rows"),
        F.count_if("kept").alias("clean_rows"),
        (total("records") - F.count_if("kept")).alias("rows_removed"))


REJECT_REASONS = ("duplicate_id", "bad_date", "missing_customer", "bad_quantity",
                  "bad_price", "bad_cost")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw record that cleaning removes, unchanged, with all its reasons.

    Reasons are listed in the order of :data:`REJECT_REASONS`; a removed copy
    also lists the value rules it fails.
    """
    require_columns(raw)
    flagged = record_flags(raw)
    reasons = F.array_compact(F.array(
        F.when(~F.col("is_first"), F.lit("duplicate_id")),
        F.when(~F.col("date_ok"), F.lit("bad_date")),
        F.when(~F.col("customer_ok"), F.lit("missing_customer")),
        F.when(~F.col("quantity_ok"), F.lit("bad_quantity")),
        F.when(~F.col("price_ok"), F.lit("bad_price")),
        F.when(~F.col("cost_ok"), F.lit("bad_cost")),
    ))
    return (flagged.where(~(F.col("is_first") & F.col("is_valid")))
            .select(*raw.columns, reasons.alias("reasons")))


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Per re-sent Transaction_ID: copies, distinct versions, the columns that
    disagree and whether the kept first copy passes the value rules.

    Two aggregation levels, both pre-aggregated before their shuffle: records
    collapse to distinct versions per ID, then versions to one row per ID.
    """
    require_columns(raw)
    cols = list(BUSINESS_COLUMNS)
    flagged = with_rule_flags(raw.where(F.col("Transaction_ID").isNotNull()))
    # NaN groups with NaN and null with null when grouping by the whole record.
    versions = (flagged.groupBy("Transaction_ID", F.struct(*cols).alias("v"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min(ORDER_COLUMN).alias("seq"),
                     F.first("is_valid").alias("valid")))
    per_col = []
    for c in cols:
        field = F.col("v")[c]
        per_col += [F.min(field).alias(f"min_{c}"), F.max(field).alias(f"max_{c}"),
                    F.count_if(field.isNull()).alias(f"nulls_{c}")]
    per_id = (versions.groupBy("Transaction_ID")
              .agg(F.sum("n").alias("copies"),
                   F.count(F.lit(1)).alias("versions"),
                   F.min("seq").alias("first_seq"),
                   F.min_by("valid", "seq").alias("kept_is_valid"),
                   *per_col)
              .where("copies >= 2"))
    differs = {
        c: (~F.col(f"min_{c}").eqNullSafe(F.col(f"max_{c}"))
            | ((F.col(f"nulls_{c}") > 0) & (F.col(f"nulls_{c}") < F.col("versions"))))
        for c in cols
    }
    conflicting = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in sorted(cols)]))
    return per_id.select(
        "Transaction_ID",
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
        "first_seq",
        conflicting.alias("conflicting_columns"),
        "kept_is_valid",
    )


def data_quality_by_month(raw: DataFrame) -> DataFrame:
    """Defect counters of the raw records per sale month ('invalid' when the
    date fails the date rule).  Summed over months they equal the validation
    record."""
    require_columns(raw)
    month = F.when(F.col("date_ok"), month_label("_ts")).otherwise(F.lit("invalid")).alias("Month")
    records = with_rule_flags(raw).groupBy(month).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("Region").isNull()).alias("null_region"),
        F.count_if(F.col("Customer_ID").isNull()).alias("null_customer"),
        F.count_if(F.coalesce(_number("Quantity") <= 0, F.lit(False))).alias("invalid_quantity"),
        F.count_if(F.coalesce(_number("Unit_Price") <= 0, F.lit(False))).alias("invalid_price"))
    firsts = with_rule_flags(first_per_key(raw)).groupBy(month).agg(
        F.count(F.lit(1)).alias("firsts"), F.count_if("is_valid").alias("clean_rows"))
    # What isn't a first copy is a duplicate; a month may have none but those.
    first, clean = (F.coalesce(c, F.lit(0)) for c in ("firsts", "clean_rows"))
    return records.join(firsts, "Month", "left").select(
        "Month", "records", (F.col("records") - first).alias("duplicate_records"), "null_region",
        "null_customer", "invalid_quantity", "invalid_price", clean.alias("clean_rows"))


# Checks of the daily loads, with the rule flag that a record fails.
LOAD_CHECKS = {"missing_region": "region_ok", "bad_date": "date_ok", "missing_customer": "customer_ok",
               "bad_quantity": "quantity_ok", "bad_price": "price_ok", "bad_cost": "cost_ok"}


def load_day() -> Column:
    """UTC calendar day of ``loaded_at``, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros("loaded_at"), 86_400 * 1_000_000).cast("int"))


def load_quality_alerts(raw: DataFrame, baseline_days: int = 28, deviations: int = 3) -> DataFrame:
    """Defect rates of each day's arriving records against the days before.

    One row per UTC day of ``loaded_at`` and check, with the day's records and
    failures and the same counts over the ``baseline_days`` before it.
    ``alert`` is true when the failures exceed what the baseline's rate leads to
    expect by more than ``deviations`` standard deviations; never without a
    baseline.  Records without a load time belong to no day.
    """
    require_columns(raw)
    loads = raw.where(F.col("loaded_at").isNotNull()).withColumns(
        {"load_day": load_day(), "region_ok": F.col("Region").isNotNull()})
    days = with_rule_flags(loads).groupBy("load_day").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(~F.col(flag)).alias(check) for check, flag in LOAD_CHECKS.items()])
    firsts = (first_per_key(raw.select("Transaction_ID", ORDER_COLUMN, "loaded_at"))
              .groupBy(load_day().alias("load_day")).agg(F.count(F.lit(1)).alias("firsts")))
    days = days.join(firsts, "load_day", "left").withColumn(
        "duplicate_id", F.col("records") - F.coalesce("firsts", F.lit(0)))
    checks = days.unpivot(["load_day", "records"], ["duplicate_id", *LOAD_CHECKS], "check_name", "failures")
    # One row per day and check, so each window sees the calendar only.
    before = (Window.partitionBy("check_name").orderBy(F.unix_date("load_day"))
              .rangeBetween(-baseline_days, -1))
    known = checks.withColumns({
        "baseline_records": F.coalesce(F.sum("records").over(before), F.lit(0)),
        "baseline_failures": F.coalesce(F.sum("failures").over(before), F.lit(0))})

    def exceeds(kind: str) -> Column:
        # f > n p + d sqrt(n p (1 - p)) with p = F / B, times B and squared.
        n, f, total, failed = (F.col(c).cast(kind) for c in ("records", "failures", "baseline_records", "baseline_failures"))
        excess, times = f * total - n * failed, F.try_multiply
        allowed = times(times(n * failed, total - failed), F.lit(deviations ** 2).cast(kind))
        return (excess > 0) & (times(excess, excess) > allowed)

    # Whole numbers tell equality exactly; only beyond 38 digits they don't fit.
    return known.select("load_day", "check_name", "records", "failures", "baseline_records", "baseline_failures",
                        F.coalesce(exceeds("decimal(19,0)"), exceeds("double")).alias("alert"))


def combined_clean_sales(pos: DataFrame, feed: DataFrame) -> DataFrame:
    """Clean point-of-sale records and partner-feed rows as one sequence.

    Arrival order is every point-of-sale record by ``ingest_seq``, then feed
    rows by file name and line number; the first record of each ID is judged
    with the same rules as :func:`clean_sales`.
    """
    require_columns(pos)
    require_columns(feed)
    cols = list(BUSINESS_COLUMNS)
    pos_rows = pos.select(
        F.lit("pos").alias("source"), F.lit(0).alias("_src"),
        F.col(ORDER_COLUMN).alias("seq"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        *[F.col(c).cast("string").alias(c) if c == "Date" else F.col(c) for c in cols])
    feed_rows = feed.select(
        F.lit("feed").alias("source"), F.lit(1).alias("_src"),
        F.lit(None).cast("long").alias("seq"),
        "file_name", "line_no",
        *[F.col(c).cast("double").alias(c) if c in ("Unit_Price", "Unit_Cost")
          else F.col(c) for c in cols])
    both = pos_rows.unionByName(feed_rows)
    judged = with_rule_flags(first_per_key(both, order=("_src", "seq", "file_name", "line_no")))
    out = enrich(judged)
    return out.select("source", "seq", "file_name", "line_no", *cols,
                      "Revenue", "Cost", "Profit", "Month")


# Reference text of clean_sales for DuckDB over the raw table, used by tests.
CLEAN_SALES_SQL = r"""
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY ingest_seq) AS rn
    FROM pos_transactions) WHERE rn = 1
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(Date, '(\d{4})-(\d{2})-(\d{2})( ([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?')
         THEN try_strptime(Date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS ts,
    CASE WHEN isnan(Unit_Price) OR isinf(Unit_Price) THEN NULL
         ELSE TRY_CAST(Unit_Price AS DECIMAL(18,2)) END AS price,
    CASE WHEN isnan(Unit_Cost) OR isinf(Unit_Cost) THEN NULL
         ELSE TRY_CAST(Unit_Cost AS DECIMAL(18,2)) END AS cost
  FROM firsts
)
SELECT ingest_seq, Transaction_ID, ts AS Date, Customer_ID,
       coalesce(Region, 'Unknown') AS Region, Product, Quantity,
       price AS Unit_Price, cost AS Unit_Cost,
       CAST(Quantity * price AS DECIMAL(18,2)) AS Revenue,
       CAST(Quantity * cost AS DECIMAL(18,2)) AS Cost,
       CAST(Quantity * price - Quantity * cost AS DECIMAL(18,2)) AS Profit,
       strftime(ts, '%Y-%m') AS Month, loaded_at
FROM parsed
WHERE ts IS NOT NULL AND Customer_ID IS NOT NULL AND Quantity > 0
  AND price > 0 AND cost >= 0
"""

# Reference text of validation_report for DuckDB.
VALIDATION_REPORT_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
raw AS (
  SELECT count(*) AS raw_rows,
         count(DISTINCT Transaction_ID) + max(CASE WHEN Transaction_ID IS NULL THEN 1 ELSE 0 END) AS ids,
         count(*) FILTER (WHERE Region IS NULL) AS missing,
         count(*) FILTER (WHERE Quantity <= 0) AS bad_qty,
         count(*) FILTER (WHERE NOT isnan(Unit_Price) AND Unit_Price <= 0) AS bad_price
  FROM pos_transactions)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows,
       CAST(raw_rows - ids AS BIGINT) AS duplicate_transaction_ids,
       CAST(missing AS BIGINT) AS missing_regions_imputed,
       CAST(bad_qty AS BIGINT) AS invalid_quantity_rows,
       CAST(bad_price AS BIGINT) AS invalid_price_rows,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS clean_rows,
       CAST(raw_rows - (SELECT count(*) FROM clean) AS BIGINT) AS rows_removed
FROM raw
"""

# Every raw record with its first-copy flag and value-rule flags, for DuckDB.
RECORD_FLAGS_SQL = r"""
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY Transaction_ID ORDER BY ingest_seq) = 1 AS is_first,
    CASE WHEN regexp_full_match(Date, '(\d{4})-(\d{2})-(\d{2})( ([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?')
         THEN try_strptime(Date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS ts,
    CASE WHEN isnan(Unit_Price) OR isinf(Unit_Price) THEN NULL
         ELSE TRY_CAST(Unit_Price AS DECIMAL(18,2)) END AS price,
    CASE WHEN isnan(Unit_Cost) OR isinf(Unit_Cost) THEN NULL
         ELSE TRY_CAST(Unit_Cost AS DECIMAL(18,2)) END AS cost
  FROM pos_transactions)
SELECT *, ts IS NOT NULL AS date_ok, Customer_ID IS NOT NULL AS customer_ok,
       coalesce(Quantity > 0, false) AS quantity_ok, coalesce(price > 0, false) AS price_ok,
       coalesce(cost >= 0, false) AS cost_ok
FROM r
"""

DATA_QUALITY_BY_MONTH_SQL = f"""
WITH f AS ({RECORD_FLAGS_SQL})
SELECT CASE WHEN date_ok THEN strftime(ts, '%Y-%m') ELSE 'invalid' END AS Month,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE NOT is_first) AS BIGINT) AS duplicate_records,
       CAST(count(*) FILTER (WHERE Region IS NULL) AS BIGINT) AS null_region,
       CAST(count(*) FILTER (WHERE Customer_ID IS NULL) AS BIGINT) AS null_customer,
       CAST(count(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS invalid_quantity,
       CAST(count(*) FILTER (WHERE NOT isnan(Unit_Price) AND Unit_Price <= 0) AS BIGINT) AS invalid_price,
       CAST(count(*) FILTER (WHERE is_first AND date_ok AND customer_ok AND quantity_ok AND price_ok
                                   AND cost_ok) AS BIGINT) AS clean_rows
FROM f GROUP BY 1
"""

REJECTED_ROWS_QUARANTINE_SQL = f"""
WITH f AS ({RECORD_FLAGS_SQL})
SELECT ingest_seq, Transaction_ID, Date, Customer_ID, Region, Product, Quantity, Unit_Price, Unit_Cost,
       loaded_at,
       list_filter([CASE WHEN NOT is_first THEN 'duplicate_id' END,
                    CASE WHEN NOT date_ok THEN 'bad_date' END,
                    CASE WHEN NOT customer_ok THEN 'missing_customer' END,
                    CASE WHEN NOT quantity_ok THEN 'bad_quantity' END,
                    CASE WHEN NOT price_ok THEN 'bad_price' END,
                    CASE WHEN NOT cost_ok THEN 'bad_cost' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE NOT (is_first AND date_ok AND customer_ok AND quantity_ok AND price_ok AND cost_ok)
"""


def _differs_sql(c: str) -> str:
    return (f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) "
            f"THEN '{c}' END")


DUPLICATE_CONFLICTS_SQL = f"""
WITH f AS ({RECORD_FLAGS_SQL})
SELECT Transaction_ID, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (Transaction_ID, Date, Customer_ID, Region, Product, Quantity, Unit_Price,
                            Unit_Cost)) AS BIGINT) AS versions,
       min(ingest_seq) AS first_seq,
       list_filter([{', '.join(_differs_sql(c) for c in sorted(BUSINESS_COLUMNS))}],
                   lambda x: x IS NOT NULL) AS conflicting_columns,
       arg_min(date_ok AND customer_ok AND quantity_ok AND price_ok AND cost_ok, ingest_seq) AS kept_is_valid
FROM f WHERE Transaction_ID IS NOT NULL GROUP BY Transaction_ID HAVING count(*) >= 2
"""


def feed_vs_pos_reconciliation(combined: DataFrame) -> DataFrame:
    """Per month and region, point-of-sale and partner-feed transactions and
    revenue after both are cleaned together, and the feed's revenue share."""
    is_feed = F.col("source") == "feed"
    per = combined.groupBy("Month", "Region").agg(
        F.count_if(~is_feed).cast("long").alias("pos_transactions"),
        money(F.coalesce(F.sum(F.when(~is_feed, F.col("Revenue"))), F.lit(0))).alias("pos_revenue"),
        F.count_if(is_feed).cast("long").alias("feed_transactions"),
        money(F.coalesce(F.sum(F.when(is_feed, F.col("Revenue"))), F.lit(0))).alias("feed_revenue"))
    total = F.col("pos_revenue") + F.col("feed_revenue")
    return per.withColumn("feed_share_pct", pct("feed_revenue", total)).orderBy("Month", "Region")


def suspected_double_sales(combined: DataFrame) -> DataFrame:
    """Sales that look booked twice under different transaction IDs.

    Cleaned sales match when customer, calendar day, product, quantity and
    price are equal, null products alike.  One row per set of two or more, with
    their IDs (null last), their sources and the revenue they may overstate.
    """
    ids = F.concat(F.array_sort(F.collect_list("Transaction_ID")),
                   F.array_repeat(F.lit(None).cast("string"), F.count_if(F.col("Transaction_ID").isNull()).cast("int")))
    sets = combined.groupBy("Customer_ID", F.to_date("Date").alias("sale_day"), "Product", "Quantity",
                            "Unit_Price").agg(
        F.count(F.lit(1)).alias("copies"), ids.alias("transaction_ids"),
        F.array_sort(F.collect_set("source")).alias("sources"))
    return sets.where("copies >= 2").withColumn(
        "surplus_revenue", money((F.col("copies") - 1) * F.col("Quantity") * F.col("Unit_Price")))


# Reference text of load_quality_alerts for DuckDB.
LOAD_QUALITY_ALERTS_SQL = f"""
WITH f AS ({RECORD_FLAGS_SQL}),
c AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, unnest([
    {{'name': 'duplicate_id', 'bad': NOT is_first}}, {{'name': 'missing_region', 'bad': Region IS NULL}},
    {{'name': 'bad_date', 'bad': NOT date_ok}}, {{'name': 'missing_customer', 'bad': NOT customer_ok}},
    {{'name': 'bad_quantity', 'bad': NOT quantity_ok}}, {{'name': 'bad_price', 'bad': NOT price_ok}},
    {{'name': 'bad_cost', 'bad': NOT cost_ok}}]) AS k
  FROM f WHERE loaded_at IS NOT NULL),
d AS (SELECT load_day, k.name AS check_name, count(*) AS n, count(*) FILTER (WHERE k.bad) AS bad
      FROM c GROUP BY ALL),
b AS (SELECT d.load_day, d.check_name, any_value(d.n) AS n, any_value(d.bad) AS bad,
             coalesce(sum(e.n), 0) AS bn, coalesce(sum(e.bad), 0) AS bbad
      FROM d LEFT JOIN d e ON e.check_name = d.check_name AND e.load_day BETWEEN d.load_day - 28 AND d.load_day - 1
      GROUP BY d.load_day, d.check_name)
SELECT load_day, check_name, CAST(n AS BIGINT) AS records, CAST(bad AS BIGINT) AS failures,
       CAST(bn AS BIGINT) AS baseline_records, CAST(bbad AS BIGINT) AS baseline_failures,
       bn > 0 AND bad * bn > n * bbad
         AND (bad * bn - n * bbad) * (bad * bn - n * bbad) > 9 * n * bbad * (bn - bbad) AS alert
FROM b
"""
