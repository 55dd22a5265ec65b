"""The star schema against its reference SQL, and its keys."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import cleaning
from tillroll.plans import star_schema
from tillroll.sources import tables

from helpers import assert_same_multiset, duck_rows, spark_rows

KEYS = list(star_schema.DIMENSIONS.values())


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sales_point_at_the_version_of_their_time(request, spark, which):
    base = request.getfixturevalue(which)
    assert_same_multiset(spark_rows(jobs.sales_star_schema(spark, base).drop(*KEYS)),
                         duck_rows(base, star_schema.STAR_SCHEMA_SQL))


def test_keys_stand_for_members_and_stay(spark, odd_dir):
    first = jobs.sales_star_schema(spark, odd_dir).cache()
    again = jobs.sales_star_schema(spark, odd_dir)
    assert first.select("ingest_seq", *KEYS).exceptAll(again.select("ingest_seq", *KEYS)).isEmpty()
    members = {"day_key": ["sale_day"], "region_key": ["Region"], "product_key": ["Product"],
               "account_key": ["Customer_ID", "account_from"]}
    for key, columns in members.items():
        pairs = first.select(key, F.struct(*columns).alias("member")).distinct()
        assert pairs.count() == pairs.select(key).distinct().count() == pairs.select("member").distinct().count()
        assert first.where(F.col(key).isNull()).isEmpty()


def test_dimensions_hold_members_without_sales(spark, odd_dir, scratch_dir):
    sales = cleaning.clean_sales(tables.pos_transactions(spark, odd_dir)).limit(1)
    crm, catalog = tables.customer_accounts(spark, odd_dir), tables.product_catalog(spark, odd_dir)
    star_schema.write_star_schema(spark, sales, crm, catalog, scratch_dir)
    sizes = {name: star_schema.read_model_table(spark, scratch_dir, name).count() for name in star_schema.DIMENSIONS}
    versions = crm.select("Customer_ID", "updated_at").distinct().count()
    assert sizes["day"] == sizes["region"] == 1 and sizes["product"] >= catalog.count()
    assert sizes["account"] in (versions, versions + 1)


def test_broken_keys_are_found(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,), (3,)], "k long")
    dimension = spark.createDataFrame([(1,), (2,), (2,), (9,)], "k long")
    assert sorted(r.k for r in star_schema.unmatched_keys(facts, dimension, "k").collect()) == [2, 3]
