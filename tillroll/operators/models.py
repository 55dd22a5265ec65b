"""Models trained and applied with Spark ML on customer-month features.

Features come from the customer-month activity table (one row per customer
and active month), so training data grows with customers and months, not
with transactions; Spark ML fits them with distributed aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import index_to_label, month_index, wall_clock_micros
from tillroll.functions.frames import join_dimension
from tillroll.operators.retention import customer_months
from tillroll.session import materialize
from tillroll.schema import MONEY

CHURN_FEATURES = ("tenure", "gap", "active_3m", "active_6m", "active_12m", "active_ratio",
                  "log_revenue", "log_transactions", "log_revenue_3m")


def _label_index(label: str) -> int:
    year, month = label.split("-")
    return int(year) * 12 + int(month) - 1


def customer_month_features(sales: DataFrame) -> DataFrame:
    """Per (customer, active month ``m``): features from months up to ``m``
    and ``churned``, true when the customer has no rows in ``m + 1``."""
    act = customer_months(sales)
    by_customer = Window.partitionBy("Customer_ID").orderBy("m")
    def trailing(n: int):
        return Window.partitionBy("Customer_ID").orderBy("m").rangeBetween(-(n - 1), 0)
    upto = by_customer.rowsBetween(Window.unboundedPreceding, 0)
    first = F.min("m").over(upto)
    prev = F.lag("m").over(by_customer)
    nxt = F.lead("m").over(by_customer)
    return act.select(
        "Customer_ID", "m",
        (F.col("m") - first).cast("double").alias("tenure"),
        F.coalesce(F.col("m") - prev, F.lit(0)).cast("double").alias("gap"),
        F.count(F.lit(1)).over(trailing(3)).cast("double").alias("active_3m"),
        F.count(F.lit(1)).over(trailing(6)).cast("double").alias("active_6m"),
        F.count(F.lit(1)).over(trailing(12)).cast("double").alias("active_12m"),
        (F.count(F.lit(1)).over(upto) / (F.col("m") - first + 1)).alias("active_ratio"),
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.col("transactions").cast("double")).alias("log_transactions"),
        F.log1p(F.greatest(F.sum(F.col("revenue").cast("double")).over(trailing(3)),
                           F.lit(0.0))).alias("log_revenue_3m"),
        (nxt.isNull() | (nxt != F.col("m") + 1)).alias("churned"))


def churn_propensity_model(sales: DataFrame, train_until: str = "2025-10",
                           score_month: str = "2025-11") -> DataFrame:
    """Probability that each customer active in ``score_month`` buys nothing
    the next month.

    A logistic regression is trained on customer-months up to
    ``train_until``, whose features use only rows up to that month and whose
    labels come from the month after.  Customers active in ``score_month``
    are scored from their rows up to ``score_month``.
    """
    train_end, score_m = _label_index(train_until), _label_index(score_month)
    # Training reads the features several times, so they are computed once.
    feats = materialize(customer_month_features(sales).where(F.col("m") <= max(train_end, score_m)))
    train = (feats.where(F.col("m") <= train_end)
             .withColumn("label", F.col("churned").cast("double")))
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    # Features of month m use rows up to m only, so no later rows leak in.
    scored = model.transform(feats.where(F.col("m") == score_m))
    return scored.select("Customer_ID",
                         vector_to_array("probability")[1].alias("churn_probability"))


def spending_history(sales: DataFrame, origins: list[int], months: int) -> DataFrame:
    """What was known of each customer at the start of each month in ``origins``,
    for customers that had bought by then: ``since_last`` purchase month (at most
    13), ``recent``, the active ones of the last three months, ``monthly``, the mean
    revenue of an active month, and ``spent`` in the ``months`` that followed."""
    known, m = F.col("m") < F.col("origin"), F.col("m")
    spans = customer_months(sales).withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where(m < F.col("origin") + months)
    revenue = F.col("revenue").cast("double")
    per = spans.groupBy("Customer_ID", "origin").agg(
        F.max(F.when(known, m)).alias("last"), F.count_if(known & (m >= F.col("origin") - 3)).alias("recent"),
        F.avg(F.when(known, revenue)).alias("monthly"), F.coalesce(F.sum(F.when(~known, revenue)), F.lit(0.0)).alias("spent"))
    return per.where("last is not null").select(
        "Customer_ID", "origin", F.least(F.col("origin") - F.col("last"), F.lit(13)).alias("since_last"), "recent", "monthly", "spent")


def customer_value_forecast(sales: DataFrame, start: str = "2025-10", months: int = 3, lessons: int = 4) -> DataFrame:
    """Revenue to expect from each customer in the ``months`` from ``start`` on.

    A customer that has just bought, or buys every month, will spend more of its
    usual amount than one that has been away.  How much more is learned from
    ``lessons`` earlier periods of the same length: per time since the last
    purchase and activity in the last three months, the revenue that followed in
    terms of the customers' mean active month.  The percent of customers that
    spend the most is left out of this, as one of them could outweigh all others.
    Nothing from ``start`` on is used.
    """
    first = _label_index(start)
    origins = [first - months * i for i in range(lessons + 1)]
    history = materialize(spending_history(sales.where(month_index("Date") < first), origins, months))
    past = history.where(F.col("origin") < first)
    largest = past.agg(F.percentile_approx("monthly", 0.99, 10_000)).first()[0] or 0.0
    share = F.sum("spent") / F.sum("monthly")
    usual = past.where(F.col("monthly") <= largest)
    overall = usual.agg(share).first()[0] or 0.0
    learned = usual.groupBy("since_last", "recent").agg(share.alias("share"))
    return join_dimension(history.where(F.col("origin") == first), learned, ["since_last", "recent"], "left").select(
        "Customer_ID", (F.coalesce("share", F.lit(overall)) * F.col("monthly")).alias("expected_revenue"))


def customer_segments_kmeans(sales: DataFrame, k: int = 4, seed: int = 42,
                             reference_date: str = "2026-01-01") -> DataFrame:
    """Behavioural segments from recency, frequency and spend.

    Log-scaled, standardized features are clustered with k-means, iterated
    until the centres move less than the tolerance.  Segment numbers are
    ordered by the centres' spend, 0 being the lowest.
    """
    per = (sales.groupBy("Customer_ID")
           .agg(F.datediff(F.lit(reference_date).cast("date"), F.max(F.to_date("Date")))
                .cast("long").alias("recency_days"),
                F.count(F.lit(1)).cast("long").alias("frequency"),
                F.sum("Revenue").cast(MONEY).alias("monetary")))
    feats = per.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features",
               predictionCol="_cluster"),
    ])
    model = pipeline.fit(feats)
    assigned = model.transform(feats)
    centres = model.stages[-1].clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: float(centres[i][2]))
    rank = {cluster: position for position, cluster in enumerate(order)}
    mapping = F.create_map(*[x for c, p in rank.items() for x in (F.lit(c), F.lit(p))])
    return assigned.select("Customer_ID", "recency_days", "frequency", "monetary",
                           mapping[F.col("_cluster")].cast("long").alias("segment"))


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue per region for the ``horizon`` months after the last month.

    Rows dated after they were received are impossible (mistyped future
    years) and are left out of the history.  Per region, a least-squares trend
    over all months with sales is combined with the region's average seasonal
    offset for the calendar month.  A month weighs as much as its transactions
    over all regions, so a month that only holds a few mistyped dates has next
    to no influence; a region without sales in a month counts as zero revenue.
    """
    possible = sales.where(wall_clock_micros("Date") <= F.unix_micros("loaded_at"))
    per = materialize(possible.groupBy("Region", (F.year("Date") * 12 + F.month("Date") - 1).alias("m"))
                      .agg(F.sum("Revenue").cast("double").alias("y"), F.count(F.lit(1)).alias("rows")))
    # One row per calendar month.
    months = [(r.m, float(r.w)) for r in per.groupBy("m").agg(F.sum("rows").alias("w")).orderBy("m").collect()]
    if not months:
        return sales.sparkSession.createDataFrame(
            [], "Region string, Month string, forecast_revenue decimal(18,2), "
                "trend_slope double, history_months bigint")
    lo, last = months[0][0], months[-1][0]
    calendar = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(w).alias("w")) for m, w in months])
    grid = per.select("Region").distinct().select("Region", F.inline(calendar))
    hist = grid.join(per.select("Region", "m", "y"), ["Region", "m"], "left").withColumn(
        "y", F.coalesce("y", F.lit(0.0)))
    x, w = (F.col("m") - F.lit(lo)).cast("double"), F.col("w")
    fit = hist.groupBy("Region").agg(
        F.count(F.lit(1)).alias("months"), F.sum(w).alias("n"), F.sum(w * x).alias("sx"),
        F.sum(w * F.col("y")).alias("sy"), F.sum(w * x * x).alias("sxx"), F.sum(w * x * F.col("y")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    trend = F.col("intercept") + F.col("slope") * (F.col("m") - F.lit(lo))
    season = (hist.join(fit.select("Region", "slope", "intercept"), "Region")
              .withColumn("resid", F.col("y") - trend)
              .groupBy("Region", F.pmod(F.col("m"), F.lit(12)).alias("moy"))
              .agg((F.sum(w * F.col("resid")) / F.sum(w)).alias("season")))
    future = fit.select("Region", "slope", "intercept", "months",
                        F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("m"))
    out = (future.withColumn("moy", F.pmod(F.col("m"), F.lit(12)))
           .join(season, ["Region", "moy"], "left")
           .withColumn("forecast", F.greatest(trend + F.coalesce("season", F.lit(0.0)), F.lit(0.0))))
    return (out.select("Region", index_to_label("m").alias("Month"),
                       F.round("forecast", 2).cast(MONEY).alias("forecast_revenue"),
                       F.col("slope").alias("trend_slope"),
                       F.col("months").cast("long").alias("history_months"))
            .orderBy("Region", "Month"))
