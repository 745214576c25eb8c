"""Offers over time, worked out by hand or by plain loops."""

import datetime as dt
import random
import time
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.operators import gold, offers
from pricelake.operators.silver import stg_listing_prices
from pricelake.plans.incremental import incremental_listing_prices
from pricelake.plans.lookback import lookback_losses
from pricelake.schemas import BRONZE, LISTING_COLUMNS
from pricelake.streaming import alerts, changes
from tests.builders import bronze, items_response, listing, listings, ts


def day(n):
    return dt.date(2026, 1, n)


def random_bronze(spark, seed, days=9, products=4):
    """Made up for the test: answers that fail, repeat within a day and land up to six days late."""
    rng, rows, landed = random.Random(seed), [], {}
    for d in range(1, days + 1):
        for p in range(products):
            for hour in rng.sample(range(12, 22), rng.choice([0, 1, 1, 2])):
                rid = len(rows) + 1
                found = [listing(f"MLA9{p}{k}", k, rng.choice([300 - 20 * d, 400, 500])) for k in range(3) if rng.random() < 0.7]
                rows.append(items_response(rid, "r", f"MLA{p}", ts(d, hour), found, status=rng.choice([200, 200, 200, 404, 500])))
                landed[rid] = ts(min(d + rng.choice([0, 0, 0, 1, 4, 6]), 28), 23)
    late = spark.createDataFrame(list(landed.items()), "id long, at timestamp")
    return bronze(spark, rows).join(late, "id").withColumn("loaded_at", F.col("at")).select(*BRONZE.fieldNames())


def changes_by_hand(rows):
    """The feed from typed listing rows: compare each product's dates one after the other."""
    held = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        held[r.product_id][r.snapshot_date][r.item_id] = tuple(r[t] for t in offers.TERMS)
    out = []
    for product, dates in held.items():
        before = {}
        for date in sorted(dates):
            now = dates[date]
            for item in now.keys() | before.keys():
                if item not in now:
                    out.append((date, product, item, "delete", None, *[None] * 5))
                elif item not in before:
                    out.append((date, product, item, "insert", None, *now[item]))
                elif now[item] != before[item]:
                    names = [t for t, a, b in zip(offers.TERMS, now[item], before[item], strict=True) if a != b]
                    out.append((date, product, item, "update", names, *now[item]))
            before = now
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_change_feed_equals_day_by_day_comparison(spark, seed):
    table = stg_listing_prices(random_bronze(spark, seed))
    want = changes_by_hand(table.collect())
    assert {w[3] for w in want} == {"insert", "update", "delete"}
    assert sorted(map(tuple, offers.listing_changes(table).collect()), key=repr) == want
    some = [day(4), day(5)]
    assert sorted(map(tuple, offers.listing_changes(table, some).collect()), key=repr) == [w for w in want if w[0] in some]


def land(rows, path):
    rows.write.mode("append").partitionBy("snapshot_date").parquet(path)


def test_streams_correct_what_late_answers_change(spark, tmp_path):
    """After a stop, late files and a withdrawn day, feed and alerts equal a computation from scratch."""
    log, path = random_bronze(spark, 5), str(tmp_path)

    def run():
        changes.stream_listing_changes(spark, f"{path}/log", f"{path}/listings", f"{path}/feed", f"{path}/feed-progress", max_files_per_trigger=7).awaitTermination()
        alerts.stream_price_alerts(spark, f"{path}/log", f"{path}/seen", f"{path}/alerts", f"{path}/alert-progress").awaitTermination()

    land(log.where("day(loaded_at) <= 5"), f"{path}/log")
    run()
    land(log.where("day(loaded_at) > 5"), f"{path}/log")
    run()
    gone = bronze(spark, [items_response(900, "r", "MLA1", ts(4, 23), status=404), items_response(901, "r", "MLA2", ts(2, 22, 30), [listing("MLA92", 1, 50)])])
    land(gone, f"{path}/log")
    run()
    run()
    whole = spark.read.schema(BRONZE).parquet(f"{path}/log")
    assert sorted(map(tuple, changes.read_changes(spark, f"{path}/feed").collect()), key=repr) == changes_by_hand(stg_listing_prices(whole).collect())
    told = alerts.read_alerts(spark, f"{path}/alerts")
    fresh = alerts.price_drops(alerts.price_observations(whole)).drop("snapshot_date")
    assert told.count() == told.select("product_id", "alerted_at").distinct().count() > 0
    assert sorted(map(tuple, told.collect())) == sorted(map(tuple, fresh.select(*told.columns).collect()))


def test_alerts_look_back_thirty_days_to_the_second(spark):
    def seen(rid, at, price, product="MLA1", **more):
        return items_response(rid, "r", product, at, [listing("MLA22", 1, price), listing("MLA21", 1, price), listing("MLA20", 1, 0)], **more)

    start = ts(1, 10)
    rows = [
        seen(1, start, 100), seen(2, start + dt.timedelta(hours=5), 90), seen(3, start + dt.timedelta(hours=6), 90),
        seen(4, start + dt.timedelta(hours=7), 10, status=500, payload="{}"),
        # Fetched at one instant: the larger id counts, here the dearer answer.
        seen(5, start + dt.timedelta(hours=8), 50), seen(6, start + dt.timedelta(hours=8), 120),
        # 720 hours after the second low of 90 it still counts, a second later only the 120 does.
        seen(7, start + dt.timedelta(hours=726), 95), seen(8, start + dt.timedelta(hours=726, seconds=1), 94),
        seen(9, start, 1000, "MLA2"), seen(10, start + dt.timedelta(hours=720, seconds=1), 1, "MLA2"),
    ]
    found = alerts.price_drops(alerts.price_observations(bronze(spark, rows))).orderBy("alerted_at").collect()
    assert [(r.product_id, r.item_id, int(r.price), int(r.previous_low), float(r.drop_pct)) for r in found] == [
        ("MLA1", "MLA21", 90, 100, 10.0), ("MLA1", "MLA21", 94, 95, 1.05)
    ]


def drops_by_hand(observations, hours):
    """Product, instant and low before of every fall: the past is kept as a queue of rising prices."""
    pasts, found = defaultdict(deque), []
    for r in sorted(observations, key=lambda r: r.fetched_at):
        past = pasts[r.product_id]
        while past and past[0][0] < r.fetched_at - dt.timedelta(hours=hours):
            past.popleft()
        if past and r.price < past[0][1]:
            found.append((r.product_id, r.fetched_at, past[0][1]))
        while past and past[-1][1] >= r.price:
            past.pop()
        past.append((r.fetched_at, r.price))
    return sorted(found)


def told(drops):
    return sorted((r.product_id, r.alerted_at, r.previous_low) for r in drops.collect())


@pytest.mark.parametrize("hours", [1, 7, 720])
def test_alerts_equal_a_walk_through_time(spark, hours):
    """Made up for the test: times on a grid, so that many lie exactly the lookback apart."""
    rng, step = random.Random(hours), dt.timedelta(hours=hours) / 64
    rows = [
        (ts(1).date(), f"MLA{p}", ts(1) + k * step, "MLA9", Decimal(rng.randint(1, 60)))
        for p, often in enumerate([0.9, 0.3, 0.03] * 4) for k in range(400) if rng.random() < often
    ]
    seen = spark.createDataFrame(rows, alerts.OBSERVATIONS)
    want = drops_by_hand(seen.collect(), hours)
    assert len(want) > 20
    assert told(alerts.price_drops(seen, hours)) == want


def test_alerts_of_a_product_polled_without_pause(spark):
    """Made up for the test: 80,000 answers of one product in 30 days. Comparing each with all
    before it takes minutes, running minima take seconds."""
    seen = spark.range(80_000).select(
        F.lit(ts(1).date()).alias("snapshot_date"), F.lit("MLA1").alias("product_id"),
        F.timestamp_seconds(F.lit(int(ts(1).timestamp())) + F.col("id") * 32).alias("fetched_at"), F.lit("MLA9").alias("item_id"),
        (F.lit(900_000) - F.col("id") + F.pmod(F.col("id") * 7919, F.lit(1009))).cast("decimal(14,2)").alias("price"),
    )
    want = drops_by_hand(seen.collect(), alerts.LOOKBACK_HOURS)
    start = time.monotonic()
    found = told(alerts.price_drops(seen))
    assert time.monotonic() - start < 45
    assert found == want and len(want) > 1000


@pytest.mark.parametrize("seed", [3, 4, 6])
def test_lookback_losses_equal_a_replay_of_every_load(spark, seed):
    log = random_bronze(spark, seed, products=3).cache()
    table = None
    for r in log.selectExpr("to_date(loaded_at - interval 3 hours) d").distinct().orderBy("d").collect():
        landed = log.where(F.expr("to_date(loaded_at - interval 3 hours)") <= r.d)
        rows = incremental_listing_prices(landed, table).select(*LISTING_COLUMNS).collect()
        table = spark.createDataFrame(rows, stg_listing_prices(log).schema)
    sides = [{(r.snapshot_date, r.product_id, r.item_id): tuple(r) for r in t.collect()} for t in (table, stg_listing_prices(log))]
    want = defaultdict(lambda: [0, 0, 0])
    for key in sides[0].keys() | sides[1].keys():
        loaded, full = (s.get(key) for s in sides)
        if loaded != full:
            want[key[:2]][0 if loaded is None else 1 if full is None else 2] += 1
    got = {(r[0], r[1]): list(r[2:]) for r in map(tuple, lookback_losses(log).collect())}
    assert got == want


def test_answers_that_land_on_their_day_are_never_lost(spark):
    rows = [items_response(k, "r", "MLA1", ts(k, 15), [listing("MLA11", 1, 10 * k)]) for k in range(1, 9)]
    assert lookback_losses(bronze(spark, rows)).collect() == []


def test_unknown_days_neither_count_nor_end_a_spell(spark):
    statuses = {1: 404, 2: 500, 3: 404, 5: 200, 6: 404, 8: 429}
    rows = [items_response(d, "r", "MLA1", ts(d), [], status=s) for d, s in statuses.items()]
    rows += [items_response(20, "r", "MLA2", ts(1, 14), [], status=200), items_response(21, "r", "MLA2", ts(1, 16), [], status=404)]
    found = sorted(tuple(r) for r in offers.products_without_sellers(bronze(spark, rows)).collect())
    assert found == [("MLA1", day(1), day(3), 2, day(5)), ("MLA1", day(6), day(6), 1, None), ("MLA2", day(1), day(1), 1, None)]


def test_survival_equals_a_plain_product_limit_estimate(spark):
    rng, rows = random.Random(8), []
    for p in range(6):
        rows += [(day(d), f"P{p}", "always", 10) for d in range(1, 21)]
        for k in range(30):
            first = rng.randint(2, 18)
            rows += [(day(d), f"P{p}", f"I{k}", 10) for d in (first, rng.randint(first, 20))]
    table = listings(spark, [(*r[:3], Decimal(r[3])) for r in sorted(set(rows))])
    tracked = spark.createDataFrame([(f"P{p}", "even" if p % 2 == 0 else "odd") for p in range(5)], "product_id string, search string")
    spans = defaultdict(list)
    for product, item in {r[1:3] for r in rows if r[2] != "always"}:
        dates = [r[0] for r in rows if r[1:3] == (product, item)]
        group = None if product == "P5" else "even" if int(product[1]) % 2 == 0 else "odd"
        spans[group].append(((max(dates) - min(dates)).days + 1, max(dates) < day(20)))
    want = {}
    for group, found in spans.items():
        left = 1.0
        for length in sorted({n for n, ended in found if ended}):
            at_risk, ended = sum(n >= length for n, _ in found), sum(n == length and e for n, e in found)
            left *= 1 - ended / at_risk
            want[group, length] = (at_risk, ended, pytest.approx(left))
    assert {(r.search, r.days): (r.at_risk, r.ended, r.survival) for r in offers.offer_survival(table, tracked).collect()} == want


def test_wrong_digits_are_found_and_sales_left_alone(spark):
    rows = [(day(d), "P", f"I{k}", 1000 + 10 * k) for d in range(1, 9) for k in range(3)]
    rows += [(day(4), "P", "digit", 100), (day(5), "P", "more", 10200), (day(6), "P", "sale", 400), (day(7), "P", "edge", "5050"), (day(7), "P", "free", 0), (day(8), "new", "X", 1)]
    table = listings(spark, [(*r[:3], Decimal(r[3])) for r in rows])
    found = {r.item_id: r for r in offers.mistyped_prices(table).collect()}
    assert set(found) == {"digit", "more", "edge"}
    assert found["more"].usual_price == Decimal("1010.00") and found["edge"].factor == 5.0


def test_discounts_are_held_against_prices_really_asked(spark):
    # (date, product, item, price, original price)
    rows = [(day(1), "P", "I", 100), (day(5), "P", "I", 80, 100), (day(6), "P", "I", 90, 150), (day(7), "P", "J", 90, 150), (day(8), "P", "I", 120, 130)]
    table = listings(spark, [(*r[:3], *map(Decimal, r[3:])) for r in rows])
    found = {(r.snapshot_date.day, r.item_id): (r.highest_price and int(r.highest_price), r.real_discount_pct and float(r.real_discount_pct), r.is_inflated)
             for r in offers.inflated_discounts(gold.fct_listing_daily(table)).collect()}
    assert found == {(5, "I"): (100, 20.0, False), (6, "I"): (100, 10.0, True), (7, "J"): (None, None, None), (8, "I"): (100, Decimal(0), True)}
