"""Test data: corrupt a transaction table on purpose, or generate one.

Random choices come from hashing the seed, a tag and a row key, never from
``rand()``, so the same seed and input give the same rows however the input
is partitioned.  Chosen samples are top-k selections by hash
(``orderBy(...).limit(k)``), which keep at most ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import index_to_first_day
from tillroll.functions.frames import join_dimension
from tillroll.schema import ORDER_COLUMN
from tillroll.session import materialize


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A repeatable uniform value in [0, 1) from the seed, a tag and keys."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *keys)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def _pick(df: DataFrame, n: int, seed: int, tag: str, key: str) -> DataFrame:
    if n <= 0:
        return df.sparkSession.createDataFrame([], f"{key} long").withColumn("_tag", F.lit(tag))
    return (df.select(key, uniform(seed, tag, key).alias("_u"))
            .orderBy("_u", key).limit(n).select(key, F.lit(tag).alias("_tag")))


def inject_defects(df: DataFrame, seed: int = 42, null_regions: int = 120,
                   zero_quantities: int = 10, negative_prices: int = 10,
                   key: str = ORDER_COLUMN) -> DataFrame:
    """Plant exact numbers of defects on disjoint records.

    ``null_regions`` records with a region get a null region, then
    ``zero_quantities`` other records with a positive quantity get quantity
    0, then ``negative_prices`` further records with a positive price get
    the price negated.  Every other value is unchanged.

    One pass draws enough candidates of every kind; the choice among them
    touches only as many rows as there are defects to plant.
    """
    kinds = {"region": (F.col("Region").isNotNull(), null_regions),
             "quantity": (F.col("Quantity") > 0, zero_quantities),
             "price": (F.col("Unit_Price") > 0, negative_prices)}
    fitting = F.array_compact(F.array(*[
        F.when(fits, F.struct(F.lit(tag).alias("_tag"), uniform(seed, tag, key).alias("_u")))
        for tag, (fits, _) in kinds.items()]))
    drawn = df.select(key, F.explode(fitting).alias("_c")).select(key, "_c.*")
    rank = F.row_number().over(Window.partitionBy("_tag").orderBy("_u", key))
    needed = sum(n for _, n in kinds.values())
    drawn = materialize(drawn.withColumn("_rank", rank).where(F.col("_rank") <= needed))
    chosen = None
    for tag, (_, n) in kinds.items():
        of_kind = drawn.where(F.col("_tag") == tag)
        free = of_kind if chosen is None else of_kind.join(chosen, key, "left_anti")
        picked = free.orderBy("_u", key).limit(n).select(key, "_tag")
        chosen = picked if chosen is None else chosen.unionByName(picked)
    marked = join_dimension(df, chosen, key, "left")
    tag = F.col("_tag")
    return marked.withColumns({
        "Region": F.when(tag == "region", F.lit(None).cast("string")).otherwise(F.col("Region")),
        "Quantity": F.when(tag == "quantity", F.lit(0).cast("long")).otherwise(F.col("Quantity")),
        "Unit_Price": F.when(tag == "price", -F.col("Unit_Price")).otherwise(F.col("Unit_Price")),
    }).select(*df.columns)


def inject_duplicates(df: DataFrame, seed: int = 42, n: int = 15,
                      key: str = ORDER_COLUMN, among: Column | None = None) -> DataFrame:
    """Append exact copies of ``n`` different records, each with a new
    arrival number greater than every existing one.  Only records for which
    ``among`` is true are copied, if it is given."""
    picked = _pick(df if among is None else df.where(among), n, seed, "duplicate", key).select(key)
    # The greatest arrival number is one value, fetched once.
    top = df.agg(F.max(key)).first()[0] or 0
    copies = df.join(picked, key, "left_semi")
    # ``copies`` holds n rows, numbered 1..n after the greatest arrival number.
    numbered = copies.withColumn("_i", F.row_number().over(Window.orderBy(key)))
    copies = numbered.withColumn(key, (F.lit(top) + F.col("_i")).cast("long")).select(*df.columns)
    return df.unionByName(copies)


REGIONS = ("East", "North", "South", "West")


def company_sales(catalog: DataFrame, customers: int, seed: int = 42, first_month: str = "2023-01",
                  months: int = 18) -> DataFrame:
    """Faultless raw transactions of a company with ``customers`` customers.

    27.5 % of them buy in the first month and 3.25 % start in each later one,
    while any remain.  In month number ``k`` a customer stays with probability
    ``0.86 + 0.03 * cos(k / 2)``; leavers never return.  An active customer makes
    one to three transactions a month in one region, each of one to seven units of
    a catalog product at 0.90 to 1.08 times its list price.  Each month's records
    are received on the first day after it.

    Every row follows from its customer, month and place by hashing, so nothing is
    shuffled and the same arguments give the same rows.
    """
    year, month = (int(x) for x in first_month.split("-"))
    opening, intake = round(0.275 * customers), max(1, round(0.0325 * customers))
    c, k, last = F.col("_c"), F.col("_k"), F.lit(months - 1).cast("long")
    start = F.when(c < opening, F.lit(0).cast("long")).otherwise(1 + F.call_function("div", c - opening, F.lit(intake)))
    lives = (catalog.sparkSession.range(customers).select(F.col("id").alias("_c"))
             .withColumn("_start", start).where(F.col("_start") <= last))
    leaves = F.array_min(F.filter(F.sequence("_start", last), lambda m: (m > F.col("_start")) & (
        uniform(seed, "stay", c, m) >= 0.86 + 0.03 * F.cos(m / 2))))
    active = lives.select("_c", F.explode(F.sequence("_start", F.coalesce(leaves - 1, last))).alias("_k"))
    bought = active.select("_c", "_k", F.explode(F.sequence(
        F.lit(0), F.floor(uniform(seed, "count", "_c", "_k") * 3).cast("int"))).alias("_t"))

    products = catalog.where("Product is not null and list_price > 0 and standard_cost >= 0").select(
        "Product", "list_price", "standard_cost").withColumn("_p", F.row_number().over(Window.orderBy("Product")) - 1)
    row = ("_c", "_k", "_t")
    first_day = index_to_first_day(F.lit(year * 12 + month - 1) + k)
    drawn = bought.withColumn("_p", F.floor(uniform(seed, "product", *row) * products.count()).cast("int"))
    number = (k * customers + c) * 3 + F.col("_t") + 1
    region = F.floor(uniform(seed, "region", "_c", "_k") * len(REGIONS)).cast("int")
    received = F.unix_date(F.add_months(first_day, 1)).cast("long") * 86_400 + F.call_function(
        "div", c * 86_400, F.lit(customers))
    return join_dimension(drawn, products, "_p").select(
        number.alias(ORDER_COLUMN),
        F.concat(F.lit("TRX-"), padded(number, 6)).alias("Transaction_ID"),
        F.date_format(F.date_add(first_day, F.floor(uniform(seed, "day", *row) * F.dayofmonth(
            F.last_day(first_day))).cast("int")), "yyyy-MM-dd").alias("Date"),
        F.concat(F.lit("CUST-"), padded(c + 1, 4)).alias("Customer_ID"),
        F.get(F.array(*map(F.lit, REGIONS)), region).alias("Region"),
        "Product",
        (1 + F.floor(uniform(seed, "quantity", *row) * 7)).cast("long").alias("Quantity"),
        F.round(F.col("list_price") * (0.90 + 0.18 * uniform(seed, "price", *row)), 2).alias("Unit_Price"),
        F.col("standard_cost").cast("double").alias("Unit_Cost"),
        F.timestamp_seconds(received).alias("loaded_at"))


def padded(number: Column, digits: int) -> Column:
    """A whole number with leading zeros up to ``digits`` digits, never cut."""
    return F.format_string(f"%0{digits}d", number)


def synthetic_dirty_sales(catalog: DataFrame, customers: int, seed: int = 42) -> DataFrame:
    """:func:`company_sales` with known faults, to test cleaning end to end: 120
    null regions, 10 quantities of 0 and 10 negative prices on different
    records, and 15 undamaged records sent again at the end."""
    damaged = inject_defects(company_sales(catalog, customers, seed), seed)
    return inject_duplicates(damaged, seed, among=F.col("Region").isNotNull() & (F.col("Quantity") > 0)
                             & (F.col("Unit_Price") > 0))


def synthetic_sales(accounts: DataFrame, catalog: DataFrame, seed: int = 42,
                    first_month: str = "2023-01", months: int = 36,
                    opening_share: float = 0.275) -> DataFrame:
    """A load-test transaction table with customer lifecycles.

    One customer per distinct ``Customer_ID`` of ``accounts``, so the table
    grows with the account base.  A customer starts in the first month with
    probability ``opening_share``, else in a uniformly drawn later month
    (the monthly intake); it stays each following month with probability
    ``0.86 + 0.03 * cos(k / 2)`` for month number ``k`` and leaves for good
    at the first miss.  Each active month has 1, 2 or 3 transactions
    (probabilities 0.68, 0.25, 0.07) with a region drawn from the accounts'
    home regions, a catalog product, 1 to 7 units and a price between 0.90
    and 1.08 times list price.
    """
    year, month = (int(x) for x in first_month.split("-"))
    m0 = year * 12 + month - 1
    customers = (accounts.where(F.col("Customer_ID").isNotNull())
                 .select("Customer_ID").distinct())
    u_start = uniform(seed, "start", "Customer_ID")
    start = F.when(u_start < opening_share, F.lit(0)).otherwise(
        1 + F.floor((u_start - opening_share) / (1 - opening_share) * (months - 1)).cast("int"))
    spans = customers.withColumn("_start", start).select(
        "Customer_ID", F.explode(F.sequence(F.col("_start"), F.lit(months - 1))).alias("_k"))
    keep_p = F.lit(0.86) + F.lit(0.03) * F.cos(F.col("_k") / 2)
    stays = (F.col("_k") == F.min("_k").over(Window.partitionBy("Customer_ID"))) | \
        (uniform(seed, "stay", "Customer_ID", "_k") < keep_p)
    life = Window.partitionBy("Customer_ID").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    active = (spans.withColumn("_stay", stays)
              .withColumn("_alive", F.bool_and("_stay").over(life))
              .where("_alive").select("Customer_ID", "_k"))
    u_n = uniform(seed, "count", "Customer_ID", "_k")
    n_txn = F.when(u_n < 0.68, 1).when(u_n < 0.93, 2).otherwise(3)
    txns = active.select("Customer_ID", "_k", F.explode(F.sequence(F.lit(1), n_txn)).alias("_t"))

    products = catalog.select("Product", "list_price", "standard_cost").withColumn(
        "_p", F.row_number().over(Window.orderBy("Product")) - 1)
    n_products = products.count()
    regions = (accounts.where(F.col("home_region").isNotNull())
               .select(F.col("home_region").alias("Region")).distinct()
               .withColumn("_r", F.row_number().over(Window.orderBy("Region")) - 1))
    n_regions = max(regions.count(), 1)
    row_key = ("Customer_ID", "_k", "_t")
    month_first = index_to_first_day(F.lit(m0) + F.col("_k"))
    day = F.date_add(month_first, F.floor(uniform(seed, "day", *row_key)
                                          * F.dayofmonth(F.last_day(month_first))).cast("int"))
    drawn = txns.withColumns({
        "_p": F.floor(uniform(seed, "product", *row_key) * n_products).cast("int"),
        "_r": F.floor(uniform(seed, "region", "Customer_ID", "_k") * n_regions).cast("int"),
        "_day": day,
        "Quantity": (1 + F.floor(uniform(seed, "quantity", *row_key) * 7)).cast("long"),
        "_price_f": F.lit(0.90) + F.lit(0.18) * uniform(seed, "price", *row_key),
    })
    joined = join_dimension(join_dimension(drawn, products, "_p"), regions, "_r", "left")
    # Received up to three days after the sale, in UTC, to the second.
    loaded_s = (F.unix_date("_day").cast("long") * 86400
                + F.floor(uniform(seed, "loaded", *row_key) * 86400 * 3).cast("long"))
    txn_id = F.format_string("TRX-%s-%d-%d", F.col("Customer_ID"), F.col("_k"), F.col("_t"))
    rows = joined.select(
        txn_id.alias("Transaction_ID"),
        F.date_format("_day", "yyyy-MM-dd").alias("Date"),
        "Customer_ID",
        F.coalesce("Region", F.lit("Unassigned")).alias("Region"),
        "Product",
        "Quantity",
        F.round(F.col("list_price") * F.col("_price_f"), 2).alias("Unit_Price"),
        F.col("standard_cost").cast("double").alias("Unit_Cost"),
        loaded_s.alias("_loaded_s"))
    # Arrival numbers follow the receipt time without gaps: the records of
    # earlier days, of earlier seconds of the day, and the rank in the second.
    # Each window sees the days, the seconds of a day or the rows of a second.
    seconds = rows.groupBy("_loaded_s").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_loaded_day", F.call_function("div", F.col("_loaded_s"), F.lit(86_400)))
    days = seconds.groupBy("_loaded_day").agg(F.sum("_n").alias("_n"))

    def earlier(window):
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = days.select("_loaded_day", earlier(Window.orderBy("_loaded_day")).alias("_days_before"))
    seconds = seconds.withColumn("_before", earlier(Window.partitionBy("_loaded_day").orderBy("_loaded_s"))).join(
        days, "_loaded_day").select("_loaded_s", (F.col("_before") + F.col("_days_before")).alias("_before"))
    rows = rows.join(seconds, "_loaded_s")
    seq = F.col("_before") + F.row_number().over(Window.partitionBy("_loaded_s").orderBy("Transaction_ID"))
    return rows.select(seq.alias(ORDER_COLUMN), "Transaction_ID", "Date", "Customer_ID", "Region",
                       "Product", "Quantity", "Unit_Price", "Unit_Cost",
                       F.timestamp_seconds("_loaded_s").alias("loaded_at"))
