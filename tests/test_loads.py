"""Landing, JSON Lines export, incremental and streaming listing loads, warehouse build."""

import datetime as dt
import json
from decimal import Decimal


from pricelake.operators import silver
from pricelake.plans.incremental import incremental_listing_prices, load_listings
from pricelake.plans.warehouse import build_warehouse
from pricelake.schemas import BRONZE, LISTING_COLUMNS
from pricelake.sources.bronze import append_bronze, read_bronze_jsonl, write_bronze_jsonl
from pricelake.streaming.listings import read_listings, stream_listing_load
from tests.builders import RAW, bronze, golden_bronze, golden_tracked, items_response, listing, ts

UTC = dt.timezone.utc


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*LISTING_COLUMNS).collect())


def test_land_local_date_exact_price_text_and_nul(spark, tmp_path):
    fetched = dt.datetime(2026, 10, 6, 1, 30, tzinfo=UTC)
    # made up for the test: a NUL inside a text field and a plain-text error body
    payload = json.dumps({"results": [listing("MLA1", 1, 1506043.15, warranty="a\u0000b", city="Ñandú")]})
    raw = spark.createDataFrame([(1, "r", "/products/{id}/items", "/products/MLA9/items", None, 200, "MLA9", fetched, payload),
                                 (2, "r", "/products/{id}/items", "/products/MLA8/items", "", 404, "MLA8", fetched, "upstream timeout")], RAW)
    now = dt.datetime(2026, 10, 6, 2, tzinfo=UTC)
    path = str(tmp_path / "bronze")
    landed = append_bronze(raw, path, now).orderBy("id").collect()
    assert [r.snapshot_date for r in landed] == [dt.date(2026, 10, 5)] * 2
    assert [r.params for r in landed] == ["{}", "{}"]
    assert "\\u0000" not in landed[0].payload and landed[1].payload == "upstream timeout"
    listing_row = silver.stg_listing_prices(spark.read.schema(BRONZE).parquet(path)).first()
    assert listing_row.price == Decimal("1506043.15")
    assert listing_row.warranty == "ab" and listing_row.seller_city == "Ñandú"
    again = append_bronze(raw, path, now)
    assert again.count() == 4
    assert append_bronze(raw.limit(0), str(tmp_path / "empty"), now).count() == 0
    assert not (tmp_path / "empty").exists()


def test_jsonl_round_trip(spark, tmp_path):
    # made up for the test: a plain-text body with accents and a missing body
    b = golden_bronze(spark).unionByName(
        bronze(spark, [items_response(99, "r", "MLA5", ts(9, 1, 2), status=500, payload="plain text, acentuación"),
                       items_response(98, "r", "MLA5", ts(9, 1, 3), status=500, payload=None)])
    )
    path = str(tmp_path / "jsonl")
    write_bronze_jsonl(b, path)
    back = read_bronze_jsonl(spark, path)
    def key(r):
        return (r.run_id, r.path, r.fetched_at, r.status)

    src = {key(r): r for r in b.collect()}
    out = back.collect()
    assert len(out) == len(src) == b.count()
    for r in out:
        s = src[key(r)]
        assert (r.run_id, r.snapshot_date, r.endpoint, r.status, r.product_id) == (s.run_id, s.snapshot_date, s.endpoint, s.status, s.product_id)
        for field in ("params", "payload"):
            a, z = getattr(s, field), getattr(r, field)
            try:
                assert json.loads(z) == json.loads(a)
            except (TypeError, ValueError):
                assert z == a
    assert any(p.name.startswith("snapshot_date=") for p in (tmp_path / "jsonl").iterdir())


def day_rows(product, day, price, status=200, hour=15, rid=None):
    listings = [listing(f"I{product}", 1, price)] if status == 200 else None
    return items_response(rid or day * 100 + hour, f"run-{day}", product, ts(day, hour, month=3), listings, status=status)


def test_incremental_equals_full_and_handles_late_data(spark, tmp_path):
    base = [day_rows("MLA1", d, 100 + d) for d in range(1, 11)] + [day_rows("MLA2", d, 50) for d in range(1, 11)]
    path = str(tmp_path / "listings")
    first = load_listings(spark, bronze(spark, base), path)
    assert rows_of(first) == rows_of(silver.stg_listing_prices(bronze(spark, base)))
    later = base + [
        day_rows("MLA1", 9, 0, status=404, hour=20),      # a later 404 erases a loaded day in the window
        day_rows("MLA2", 10, 0, status=404, hour=20),
        day_rows("MLA1", 10, 0, status=404, hour=20),      # every product on day 10 now fails: the day empties
        day_rows("MLA3", 7, 70),                           # late, 3 days before the newest: loaded
        day_rows("MLA3", 6, 60),                           # late, 4 days before: outside the window
    ]
    b2 = bronze(spark, later)
    before = spark.createDataFrame(first.collect(), first.schema)
    expected = rows_of(incremental_listing_prices(b2, before))
    second = load_listings(spark, b2, path)
    second_rows = rows_of(second)
    assert second_rows == expected
    dates = {r.snapshot_date for r in second.collect()}
    assert dt.date(2026, 3, 10) not in dates
    mla3 = sorted(r.snapshot_date for r in second.filter("product_id = 'MLA3'").collect())
    assert mla3 == [dt.date(2026, 3, 7)]
    assert second.filter("product_id = 'MLA1' and snapshot_date = date'2026-03-09'").count() == 0
    # day 10 emptied, so the newest date moved back and a rerun's window starts earlier
    after = spark.createDataFrame(second.collect(), second.schema)
    rerun_expected = rows_of(incremental_listing_prices(b2, after))
    rerun = rows_of(load_listings(spark, b2, path))
    assert rerun == rerun_expected
    assert rows_of(load_listings(spark, b2, path)) == rerun
    assert rows_of(load_listings(spark, b2, path, full_refresh=True)) == rows_of(silver.stg_listing_prices(b2))


def test_full_refresh_drops_dates_that_no_longer_exist(spark, tmp_path):
    path = str(tmp_path / "listings")
    load_listings(spark, bronze(spark, [day_rows("MLA1", d, 10) for d in range(1, 4)]), path)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        only_later = bronze(spark, [day_rows("MLA1", d, 10) for d in range(2, 4)])
        refreshed = load_listings(spark, only_later, path, full_refresh=True)
        assert sorted({r.snapshot_date.day for r in refreshed.collect()}) == [2, 3]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_incremental_rerun_is_idempotent(spark, tmp_path):
    base = [day_rows("MLA1", d, 100 + d) for d in range(1, 8)]
    later = base + [day_rows("MLA1", 6, 0, status=404, hour=20), day_rows("MLA2", 5, 10)]
    path = str(tmp_path / "listings")
    load_listings(spark, bronze(spark, base), path)
    once = rows_of(load_listings(spark, bronze(spark, later), path))
    twice = rows_of(load_listings(spark, bronze(spark, later), path))
    assert once == twice == rows_of(silver.stg_listing_prices(bronze(spark, later)))


def land(df, path):
    df.select(*BRONZE.fieldNames()).write.mode("append").partitionBy("snapshot_date").parquet(path)


def test_stream_equals_batch_with_restart_late_files_and_retraction(spark, tmp_path):
    early = [day_rows("MLA1", d, 100 + d) for d in range(1, 6)] + [day_rows("MLA2", d, 50) for d in range(1, 6)]
    late = [day_rows("MLA1", 2, 0, status=404, hour=22), day_rows("MLA3", 1, 30), day_rows("MLA2", 5, 55, hour=23)]
    src, target, ckpt = str(tmp_path / "b"), str(tmp_path / "t"), str(tmp_path / "c")
    land(bronze(spark, early[:4]), src)
    land(bronze(spark, early[4:]), src)
    stream_listing_load(spark, src, target, ckpt, max_files_per_trigger=2).awaitTermination()
    land(bronze(spark, late[:1]), src)
    stream_listing_load(spark, src, target, ckpt).awaitTermination()
    land(bronze(spark, late[1:]), src)
    stream_listing_load(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = silver.stg_listing_prices(bronze(spark, early + late))
    assert rows_of(read_listings(spark, target)) == rows_of(expected)
    stream_listing_load(spark, src, target, ckpt).awaitTermination()
    assert rows_of(read_listings(spark, target)) == rows_of(expected)


def test_warehouse_build_is_repeatable(spark, tmp_path):
    b, tracked = golden_bronze(spark), golden_tracked(spark)
    path = str(tmp_path / "wh")
    first = {r.table_name: (r.row_count, r.error_failures, r.passed) for r in build_warehouse(spark, b, tracked, path).collect()}
    assert len(first) == 9 and all(v[2] for v in first.values())
    snapshot = {t: sorted(map(tuple, spark.read.parquet(f"{path}/{t}").collect())) for t in first}
    second = {r.table_name: (r.row_count, r.error_failures, r.passed) for r in build_warehouse(spark, b, tracked, path).collect()}
    assert second == first
    assert {t: sorted(map(tuple, spark.read.parquet(f"{path}/{t}").collect())) for t in first} == snapshot


def test_warehouse_skips_dependants_of_failed_table(spark, tmp_path):
    bad = bronze(spark, [items_response(1, "r", "MLA1", ts(5), [listing("MLA11", 1, 0)])])
    out = {r.table_name: r for r in build_warehouse(spark, bad, golden_tracked(spark).limit(0), str(tmp_path / "wh")).collect()}
    assert out["stg_listing_prices"].passed is False
    assert "scd_listing_prices" not in out and "fct_product_daily" not in out


def test_landing_and_export_round_trip_the_odd_tables(spark, tables_root, tmp_path):
    import os

    from pricelake.sources.tables import read_table

    b = read_table(spark, os.path.join(tables_root, "odd"), "api_responses")
    src = b.collect()
    now = dt.datetime(2026, 4, 1, tzinfo=UTC)
    landed = {r.id: r for r in append_bronze(b, str(tmp_path / "bronze"), now).collect()}
    assert len(landed) == len(src)
    for r in src:
        o = landed[r.id]
        payload = None if r.payload is None else r.payload.replace("\\u0000", "").replace("\x00", "")
        params = "{}" if not r.params else r.params.replace("\\u0000", "")
        local_day = (r.fetched_at - dt.timedelta(hours=3)).date()
        assert (o.payload, o.params, o.snapshot_date, o.loaded_at.replace(tzinfo=None)) == (
            payload, params, local_day, now.replace(tzinfo=None))
    write_bronze_jsonl(b, str(tmp_path / "jsonl"))
    back = read_bronze_jsonl(spark, str(tmp_path / "jsonl")).collect()
    assert len(back) == len(src)

    def key(r):
        return (r.run_id, r.path, r.fetched_at, r.status, r.product_id)

    by_key = {}
    for r in src:
        by_key.setdefault(key(r), []).append(r)

    def same(a, z):
        try:
            return json.loads(z) == json.loads(a)
        except (TypeError, ValueError):
            return z == a

    for r in back:
        assert any(same(c.params, r.params) and same(c.payload, r.payload) for c in by_key[key(r)])


def test_warehouse_on_landed_tables_skips_what_failed_listings_feed(spark, tables_root, tmp_path):
    import os

    from pricelake.plans import jobs

    t = jobs.Tables(spark, os.path.join(tables_root, "sf0.01"))
    out = {r.table_name: r for r in build_warehouse(spark, t.bronze, t.tracked, str(tmp_path / "wh")).collect()}
    listings = out["stg_listing_prices"]
    assert listings.passed is False and listings.error_failures > 0
    assert listings.row_count == silver.stg_listing_prices(t.bronze).count()
    assert set(out) == {"stg_listing_prices", "stg_products", "dim_product"}
    assert out["stg_products"].passed and out["dim_product"].passed


def test_warehouse_goes_on_where_severities_are_lowered(spark, tables_root):
    import os

    import pytest

    from pricelake.plans import jobs

    base = os.path.join(tables_root, "sf0.001")
    out = {r.table_name: r for r in jobs.build_warehouse(spark, base).collect()}
    assert len(out) == 9 and all(r.passed and r.error_failures == 0 for r in out.values())
    assert out["stg_listing_prices"].warn_failures > 0
    t = jobs.Tables(spark, base)
    with pytest.raises(ValueError):
        build_warehouse(spark, t.bronze, t.tracked, "unused", severities={"not_null:no_table.price": "warn"})


def test_loads_ask_the_file_system_of_the_path(spark, tmp_path):
    """With a path like file:/x, an old row that lands late stays out and an emptied date is emptied."""
    path = f"file:{tmp_path}/listings"
    first = [items_response(1, "r", "MLA1", ts(3), [listing("MLA11", 1, 10)]), items_response(2, "r", "MLA1", ts(12), [listing("MLA11", 1, 11)]),
             items_response(3, "r", "MLA1", ts(11), [listing("MLA11", 1, 12)])]
    load_listings(spark, bronze(spark, first), path)
    late = [items_response(4, "r", "MLA2", ts(3), [listing("MLA21", 1, 10)]), items_response(5, "r", "MLA1", ts(11, 20), status=404)]
    got = load_listings(spark, bronze(spark, first + late), path).collect()
    assert sorted((r.snapshot_date.day, r.item_id) for r in got) == [(3, "MLA11"), (12, "MLA11")]


def test_partitioned_writes_make_few_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [items_response(k, "r", f"MLA{k}", ts(1 + k % 10), [listing(f"MLA9{k}", 1, 10)]) for k in range(200)]
        load_listings(spark, bronze(spark, rows).repartition(8), str(tmp_path / "t"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert all(len(list(d.glob("*.parquet"))) <= 2 for d in (tmp_path / "t").glob("snapshot_date=*"))


def test_text_is_kept_as_landed(spark, tmp_path):
    # Made up for the test: bodies that are easily altered on the way.
    bodies = ['"quoted text"', "null", "plain", '{"a": "x\\\\u0000y"}', '{"a": 1, "a": 2}', None]
    b = bronze(spark, [items_response(k, "r", f"MLA{k}", ts(3, 10, k), payload=p) if p else items_response(k, "r", f"MLA{k}", ts(3, 10, k))[:8] + (None,) for k, p in enumerate(bodies)])
    assert [r.payload for r in b.orderBy("id").collect()] == bodies
    write_bronze_jsonl(b, str(tmp_path / "j"))
    back = [r.payload for r in read_bronze_jsonl(spark, str(tmp_path / "j")).orderBy("fetched_at").collect()]
    assert back[:3] == bodies[:3] and json.loads(back[3]) == json.loads(bodies[3]) and back[5] is None
    assert "not_json" not in [r.reason for r in silver.unparsable_responses(b).collect() if r.id in (0, 4)]
