"""Market figures, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.operators import gold, market
from tests.builders import listings


def day(n, month=1):
    return dt.date(2026, month, n)


def money(*values):
    return tuple(None if v is None else Decimal(str(v)).quantize(Decimal("0.01")) for v in values)


def test_dollar_prices_carry_the_last_rate_forward(spark):
    # 3 and 4 January 2026 are a weekend: no rates, and none before the 2nd.
    rates = spark.createDataFrame([(day(2), Decimal(1000)), (day(5), Decimal(1250))], "snapshot_date date, ars_per_usd decimal(14,2)")
    rows = [(day(1), "P", "A", 1), (day(2), "P", "A", 2000), (day(4), "P", "A", 2000), (day(5), "P", "A", 2000), (day(5), "P", "B", 3), (day(5), "P", "C", None), (day(6), "P", "D", 1)]
    table = listings(spark, [(*r[:3], None if r[3] is None else Decimal(r[3])) for r in rows])
    currency = F.when(F.col("item_id") == "B", "USD").when(F.col("item_id") == "D", "EUR").otherwise("ARS")
    found = [tuple(r) for r in market.usd_price_changes(table.withColumn("currency_id", currency), rates).orderBy("snapshot_date").collect()]
    assert found == [
        (day(2), "P", *money(1000, 2000, 2, None, None)), (day(4), "P", *money(1000, 2000, 2, 0, 0)), (day(5), "P", *money(1250, 2000, 1.6, 0, -20)),
    ]


def test_subtotals_are_told_from_missing_attributes(spark):
    products = spark.createDataFrame([("P1", "B", "L", "M"), ("P2", "B", None, None), ("P3", None, None, None)], "product_id string, brand string, line string, model string")
    rows = [(day(1), "P1", "A", "10.01", None, True, "x", 1), (day(1), "P1", "B", "10.02", None, True, "x", 2), (day(1), "P2", "C", "30", None, True, "x", 1),
            (day(1), "P3", "D", None, None, True, "x", None), (day(1), "P4", "E", "50", None, True, "x", 3)]
    table = listings(spark, [(*r[:3], None if r[3] is None else Decimal(r[3]), *r[4:]) for r in rows])
    found = {tuple(r)[1:5]: tuple(r)[5:] for r in market.market_rollup(table, products).collect()}
    assert len(found) == 3 + 3 + 2 + 1
    assert found["all", None, None, None] == (5, 4, 3, *money("10.01", "20.01", 50))
    assert found["brand", "B", None, None] == found["brand", "B", None, None][:3] + money("10.01", "10.02", 30)
    assert found["brand", None, None, None] == (2, 2, 1, *money(50, 50, 50))
    assert found["line", "B", None, None] == found["model", "B", None, None] == (1, 1, 1, *money(30, 30, 30))
    assert found["model", "B", "L", "M"] == (2, 1, 2, *money("10.01", "10.02", "10.02"))


def test_sellers_of_any_dates_come_from_daily_summaries(spark):
    """3,000 sellers a day, a third of them new each day."""
    rows = spark.range(0, 40 * 3000).select(
        F.date_add(F.lit(day(1)), (F.col("id") / 3000).cast("int")).alias("snapshot_date"), F.concat(F.lit("P"), F.col("id") % 3).alias("product_id"),
        (F.col("id") % 3000 + (F.col("id") / 3000).cast("int") * 1000).alias("seller_id"),
    )
    tracked = spark.createDataFrame([("P0", "g"), ("P1", "g")], "product_id string, search string")
    summaries = market.seller_summaries(rows, tracked).cache()
    assert summaries.select(F.max(F.octet_length("sellers"))).first()[0] < 20_000
    placed = rows.join(tracked, "product_id", "left")
    for r in market.seller_reach(summaries).where("day(snapshot_date) in (1, 9)").collect():
        for days in (1, 7, 30):
            near = placed.where(F.col("search").eqNullSafe(F.lit(r.search)) & F.datediff(F.lit(r.snapshot_date), "snapshot_date").between(0, days - 1))
            exact = near.select("seller_id").distinct().count()
            assert r[f"sellers_{days}_day" + "s" * (days > 1)] == pytest.approx(exact, rel=0.05)
    both = {r.search: r.sellers for r in market.sellers_between(summaries, F.lit(day(3)), F.lit(day(5))).collect()}
    near = placed.where("day(snapshot_date) between 3 and 5 and month(snapshot_date) = 1").groupBy("search").agg(F.count_distinct("seller_id"))
    assert both == {search: pytest.approx(exact, rel=0.05) for search, exact in near.collect()}


def test_prices_below_their_usual_level(spark):
    rows = [(day(1), "P", "A", 1), (day(2), "P", "A", 100), (day(3), "P", "A", 110), (day(31), "P", "A", 115), (day(1, 2), "P", "A", 99), (day(1, 2), "new", "B", 5), (day(31), "gone", "C", 5)]
    daily = gold.fct_product_daily(listings(spark, [(*r[:3], Decimal(r[3])) for r in rows]))
    products = spark.createDataFrame([("P", "Lamp", "home")], "product_id string, display_name string, search string")
    found = {r.product_id: tuple(r)[1:] for r in market.below_usual_prices(daily, products).collect()}
    # The first day is 31 days back and no longer counts.
    assert found == {"P": ("Lamp", "home", *money(99, 110), 3, *money(-10), True), "new": (None, None, *money(5, None), 0, None, None)}


def test_free_shipping_against_the_rest(spark):
    rows = [(day(1), "P", "A", 120, None, True), (day(1), "P", "B", 100, None, None), (day(1), "P", "C", 110, None, False), (day(2), "P", "A", 120, None, True), (day(3), "P", "A", 5, None, True), (day(3), "P", "B", 0, None, False)]
    facts = gold.fct_listing_daily(listings(spark, [(*r[:3], Decimal(r[3]), *r[4:]) for r in rows]))
    found = [tuple(r)[2:] for r in market.shipping_cost_of_free(facts).orderBy("snapshot_date").collect()]
    assert found == [money(120, 100, 20, 20), money(120, None, None, None), money(5, 0, 5, None)]
