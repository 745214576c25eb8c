"""Product selection: refs, search pages, watchlist matching, pins and greedy quotas."""

import datetime as dt
import random

import pytest

from pricelake.operators import discovery
from pricelake.schemas import AVAILABILITY, TRACKED_PRODUCTS, WATCH_PINS, WATCH_RULES
from tests.builders import attr, bronze, detail_response, items_response, listing, search_response, ts

UTC = dt.timezone.utc


def refs_of(spark, pins):
    df = spark.createDataFrame([(i + 1, r, g) for i, (r, g) in enumerate(pins)], WATCH_PINS)
    return discovery.resolve_product_refs(df)


def test_resolve_refs(spark):
    pins = [("https://tienda.test/x/p/MLA2020003344#wid=MLA7070001122", None), (" mla2020003344 ", "g"),
            ("MLA-1234567", None), ("https://tienda.test/ofertas?q=x", None), ("\tMLA55\n", None)]
    got = [(r.product_id, r.reject_reason) for r in refs_of(spark, pins).orderBy("priority").collect()]
    assert got == [("MLA2020003344", None), ("MLA2020003344", None), (None, "listing_link"),
                   (None, "unrecognised"), ("MLA55", None)]


def rules_df(spark, rules):
    return spark.createDataFrame(rules, WATCH_RULES)


def candidates_df(spark, rows):
    return spark.createDataFrame(
        rows, "priority long, rule_name string, rank int, product_id string, name string, domain_id string, model string")


def test_match_watchlist_include_exclude(spark):
    rules = rules_df(spark, [(1, "s24", "samsung s24", None, 10, r"\bs24\b", r"\b(fe|plus)\b")])
    names = ["S24", "S24 Fe", "S24 Plus", "S24 Negro", "S7"]
    cands = candidates_df(spark, [(1, "s24", i, f"MLA{i}", n, None, None) for i, n in enumerate(names)])
    got = [r.matched for r in discovery.match_watchlist(cands, rules).orderBy("rank").collect()]
    assert got == [True, False, False, True, False]


def test_model_joins_name_and_empty_patterns_impose_nothing(spark):
    rules = rules_df(spark, [(1, "a", "q", None, 10, "", None), (2, "b", "q", None, 10, r"\bnova 19\b", "")])
    cands = candidates_df(spark, [(1, "a", 0, "MLA1", "anything", None, None), (2, "b", 0, "MLA2", "19 blue", None, "Nova"),
                                  (2, "b", 1, "MLA3", "Nova 19", None, "")])
    got = [r.matched for r in discovery.match_watchlist(cands, rules).orderBy("priority", "rank").collect()]
    assert got == [True, True, True]


def test_search_pages_only_first_four_offsets(spark):
    fetched = ts(5)
    pages = [search_response(i + 1, "run-s", fetched, "zeta", 30 * i,
                             [{"id": f"MLA{i}{j}", "name": "zeta", "domain_id": "MLA-CELLPHONES", "attributes": []}
                              for j in range(2)] + [{"id": "", "name": "blank"}, {"id": None, "name": "none"}])
             for i in range(50)]
    b = bronze(spark, pages)
    rules = rules_df(spark, [(1, "zeta", "zeta", "MLA-CELLPHONES", 10, None, None)])
    got = discovery.search_candidates(b, rules, "run-s").collect()
    assert sorted(r.rank for r in got) == [0, 1, 30, 31, 60, 61, 90, 91]


def test_search_page_domain_is_null_safe_and_latest_copy_wins(spark):
    def res(pid):
        return [{"id": pid, "name": "n", "attributes": [attr("MODEL", "a"), attr("MODEL", "b")]}]

    pages = [search_response(1, "r", ts(5), "q", 0, res("MLAOLD"), domain=None),
             search_response(2, "r", ts(5, 16), "q", 0, res("MLANEW"), domain=None),
             search_response(3, "r", ts(5), "q", 30, res("MLAX"), domain="OTHER")]
    rules = rules_df(spark, [(1, "q", "q", None, 10, None, None)])
    got = [(r.rank, r.product_id, r.model) for r in discovery.search_candidates(bronze(spark, pages), rules, "r").collect()]
    assert got == [(0, "MLANEW", "b")]


def availability_df(spark, rows):
    return spark.createDataFrame(rows, AVAILABILITY)


def details(products, name_of=lambda p: f"detail {p}"):
    return [detail_response(100 + i, "run-d", p, ts(4), name_of(p), []) for i, p in enumerate(products)]


def matched_df(spark, rows):
    return spark.createDataFrame(
        [(p, r, k, pid, f"search {pid}", "MLA-D", True) for p, r, k, pid in rows],
        "priority long, rule_name string, rank int, product_id string, name string, domain_id string, matched boolean")


def select(spark, matched_rows, rules, avail, pins, detail_products):
    b = bronze(spark, details(detail_products))
    refs = refs_of(spark, pins) if pins else refs_of(spark, [("x", None)]).limit(0)
    out = discovery.select_tracked_products(matched_df(spark, matched_rows), availability_df(spark, avail), b,
                                            rules_df(spark, rules), refs)
    return [(r.product_id, r.search, r.name, r.pick_order) for r in out.orderBy("pick_order").collect()]


def test_pins_first_then_search(spark):
    pins = [("MLA1", "destacados"), ("MLA999", "sin-catalogo"), ("MLA901", None)]
    got = select(spark, [(1, "rule", 0, "MLA901"), (1, "rule", 1, "MLA902")], [(1, "rule", "q", None, 10, None, None)],
                 [("MLA1", 404, 0), ("MLA901", 200, 3), ("MLA902", 200, 5)], pins, ["MLA1", "MLA901", "MLA902"])
    assert [(p, s) for p, s, _, _ in got] == [("MLA1", "destacados"), ("MLA901", "favoritos"), ("MLA902", "rule")]


def test_quota_skips_products_without_sellers(spark):
    got = select(spark, [(1, "r", i, f"MLA90{i}") for i in range(1, 5)], [(1, "r", "q", None, 2, None, None)],
                 [("MLA901", 404, None), ("MLA902", 200, 1), ("MLA903", 200, 2), ("MLA904", 200, 3)], [], ["MLA902", "MLA903"])
    assert [(p, n) for p, _, n, _ in got] == [("MLA902", "detail MLA902"), ("MLA903", "detail MLA903")]


def test_claims_carry_over_between_rules(spark):
    a = [(1, "a", i, f"MLA7{i:02d}") for i in range(30)] + [(1, "a", 30, "MLA901")]
    b = [(2, "b", 0, "MLA901"), (2, "b", 1, "MLA801")]
    avail = [(f"MLA7{i:02d}", 404, None) for i in range(30)] + [("MLA901", 200, 1), ("MLA801", 200, 1)]
    got = select(spark, a + b, [(1, "a", "q", None, 11, None, None), (2, "b", "q", None, 1, None, None)], avail, [], [])
    assert [(p, s) for p, s, _, _ in got] == [("MLA901", "a"), ("MLA801", "b")]


def sequential_model(matched, rules, avail, pinned_ids, kept_pins):
    """The greedy walk written plainly, one rule after another."""
    claimed = set(pinned_ids)
    out = list(kept_pins)
    for prio, quota in sorted(rules):
        q = quota or 10
        mine = sorted((r for r in matched if r[0] == prio), key=lambda r: r[2])[: 3 * q]
        taken = 0
        for _, _, _, pid in mine:
            if taken >= q:
                break
            if pid in claimed:
                continue
            claimed.add(pid)
            if avail.get(pid) == 200:
                out.append(pid)
                taken += 1
    return out


def test_greedy_selection_equals_sequential_model(spark):
    rng = random.Random(7)
    for trial in range(3):
        products = [f"MLA6{i:02d}" for i in range(25)]
        rules = [(p, rng.choice([None, 1, 2, 3])) for p in range(1, 6)]
        matched = []
        for prio, _ in rules:
            picks = [rng.choice(products) for _ in range(rng.randint(3, 12))]
            matched += [(prio, f"rule{prio}", k, pid) for k, pid in enumerate(picks)]
        avail = {p: rng.choice([200, 200, 404]) for p in products}
        pinned = rng.sample(products, 2)
        expected = sequential_model(matched, rules, avail, pinned, [])
        got = select(spark, matched, [(p, f"rule{p}", "q", None, q, None, None) for p, q in rules],
                     [(p, s, 1) for p, s in avail.items()], [(p, "pins") for p in pinned], [])
        assert [p for p, s, _, _ in got if s != "pins"] == expected, trial


def test_registry_staleness(spark):
    now = dt.datetime(2026, 3, 10, tzinfo=UTC)
    def due(rows, fp="f"):
        df = spark.createDataFrame(rows, TRACKED_PRODUCTS)
        return discovery.registry_staleness(df, fp, now).first().due
    fresh = [("MLA1", "n", None, "g", now - dt.timedelta(days=1), "f")]
    assert due([]) is True
    assert due(fresh) is False
    assert due(fresh, "other") is True
    assert due([("MLA1", "n", None, "g", now - dt.timedelta(days=8), "f")]) is True


def test_pending_fetches_and_run_coverage(spark):
    rows = [items_response(1, "run-1", "MLA901", ts(5), [listing("MLAI1", 1, 10), listing("MLAI2", 2, 11)]),
            items_response(2, "run-1", "MLA902", ts(5), status=404)]
    b = bronze(spark, rows)
    tracked = spark.createDataFrame(
        [(p, "n", None, "g", ts(4), "f") for p in ["MLA901", "MLA902", "MLA903"]], TRACKED_PRODUCTS)
    pending = [r.product_id for r in discovery.pending_price_fetches(tracked, b, "run-1").collect()]
    assert pending == ["MLA903"]
    cov = discovery.run_coverage(b).first()
    assert (cov.products, cov.products_with_sellers, cov.products_without_sellers, cov.listings) == (2, 1, 1, 2)


def test_invalid_rule_pattern_fails_early(spark):
    import pytest

    # made up for the test: a rule whose include pattern does not compile
    with pytest.raises(Exception):
        discovery.validate_rule_patterns(rules_df(spark, [(1, "bad", "q", None, 1, "(unclosed", None)]))


def test_selection_on_landed_tables_equals_sequential_model(spark, tables_root):
    import os

    from pricelake.plans import jobs

    for scale in ["sf0.01", "odd", "sf0.1"]:
        base = os.path.join(tables_root, scale)
        t = jobs.Tables(spark, base)
        matched = [(r.priority, r.rule_name, r.rank, r.product_id) for r in t.matched.filter("matched").collect()]
        rules = [(r.priority, r.max_products) for r in t.rules.collect()]
        avail = {r.product_id: r.status for r in t.table("availability").collect()}
        pinned_ids = {r.product_id for r in t.refs.filter("product_id is not null").collect()}
        kept = [r.product_id for r in jobs.pinned_products(spark, base).orderBy("priority").collect()]
        expected = sequential_model(matched, rules, avail, pinned_ids, kept)
        got = [r.product_id for r in t.selection.orderBy("pick_order").collect()]
        assert got == expected, scale


def test_preview_on_landed_tables_equals_plain_counts(spark, tables_root):
    import os

    from pricelake.plans import jobs

    base = os.path.join(tables_root, "sf0.01")
    t = jobs.Tables(spark, base)
    selection = [(r.product_id, r.search) for r in t.selection.collect()]
    matched = [(r.rule_name, r.rank, r.name, r.matched) for r in t.matched.collect()]
    sellers = {r.product_id: r.sellers for r in t.table("availability").collect()}
    expected = {}
    for pid, search in selection:
        kept, total, rejected, names = expected.get(search, (0, 0, 0, []))
        expected[search] = (kept + 1, total + (sellers.get(pid) or 0), rejected, names)
    for rule in {m[0] for m in matched if not m[3]}:
        rows = sorted((rank, name) for r, rank, name, ok in matched if r == rule and not ok)
        kept, total, _, _ = expected.get(rule, (0, 0, 0, []))
        expected[rule] = (kept, total, len(rows), [n for _, n in rows[:15]])
    got = {r.search: (r.kept, r.sellers, r.rejected, list(r.rejected_names))
           for r in discovery.discovery_preview(t.selection, t.matched, t.table("availability")).collect()}
    assert got == expected


def test_refresh_replaces_registry_only_when_due(spark, tables_root, tmp_path):
    import os

    from pricelake.plans import jobs, refresh

    base = os.path.join(tables_root, "sf0.01")
    t = jobs.Tables(spark, base)
    pins = t.table("watch_pins")
    now = dt.datetime(2026, 4, 1, tzinfo=UTC)
    fresh = spark.createDataFrame([("MLA1", "n", None, "g", now - dt.timedelta(days=1), "fp")], TRACKED_PRODUCTS)
    kept = refresh.refresh_tracked_products(t.bronze, t.rules, pins, t.table("availability"), fresh, "fp", now,
                                            str(tmp_path / "r1"))
    assert [r.product_id for r in kept.collect()] == ["MLA1"] and not (tmp_path / "r1").exists()
    written = refresh.refresh_tracked_products(t.bronze, t.rules, pins, t.table("availability"), fresh, "new-fp", now,
                                               str(tmp_path / "r2"))
    rows = written.collect()
    chosen = {r.product_id: r.search for r in t.selection.collect()}
    assert {r.product_id: r.search for r in rows} == chosen
    assert {(r.refreshed_at.replace(tzinfo=None), r.watchlist_fingerprint) for r in rows} == {(now.replace(tzinfo=None), "new-fp")}


@pytest.mark.parametrize("rule", [("nothing", "("), ("[", None)])
def test_a_broken_pattern_fails_even_if_nothing_is_held_against_it(spark, rule):
    rules = spark.createDataFrame([(1, "r", "q", None, None, *rule)], WATCH_RULES)
    candidates = spark.createDataFrame([], "priority long, rule_name string, rank int, product_id string, name string, domain_id string, model string")
    with pytest.raises(Exception, match="(?i)pattern|regex"):
        discovery.match_watchlist(candidates, rules).collect()
