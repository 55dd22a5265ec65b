"""Merging of spelling variants.  All records are made up."""

from tillroll import jobs
from tillroll.operators import harmonize

COLUMNS = "ingest_seq long, Transaction_ID string, Date string, Customer_ID string, Region string, Product string, " \
          "Quantity long, Unit_Price double, Unit_Cost double"


def test_variants_become_the_most_frequent_spelling(spark):
    def row(seq, ident, customer, region, product="P"):
        return (seq, ident, "2024-01-01", customer, region, product, 1, 2.0, 1.0)

    raw = spark.createDataFrame([
        row(1, "t1 ", "C", "East"), row(2, "T1", "C", "East"), row(3, "T1", "C", "EAST"),   # copies of one sale
        row(4, "T2", "c ", " éast"), row(5, "T3", "C", "Éast"),                   # ties go to the smaller one
        row(6, "T4", " ", "East"), row(7, "T5", "D", "", "p"), row(8, "T6", "D", None, None)], COLUMNS)
    found = {r.ingest_seq: r for r in harmonize.harmonized_sales(raw).collect()}
    assert set(found) == {1, 4, 5, 7, 8}
    assert (found[1].Transaction_ID, found[1].repaired) == ("T1", ["Transaction_ID"])
    assert (found[4].Customer_ID, found[4].Region, found[4].repaired) == ("C", "Éast", ["Customer_ID", "Region"])
    assert found[5].repaired == []
    assert (found[7].Region, found[7].Product, found[7].repaired) == ("Unknown", "P", ["Product", "Region"])
    assert (found[8].Region, found[8].Product, found[8].repaired) == ("Unknown", None, [])


def test_no_variants_are_left(spark, odd_dir):
    sales = jobs.harmonized_sales(spark, odd_dir).cache()
    for column in harmonize.VARIANT_COLUMNS:
        values = sales.select(column).where(f"{column} is not null").distinct()
        assert values.count() == values.select(harmonize.without_variation(column)).distinct().count()
    assert sales.join(jobs.clean_sales(spark, odd_dir), "ingest_seq", "left_anti").isEmpty()
