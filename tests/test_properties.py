"""Properties over random listing histories: the history invariants always hold, the
result does not depend on input order, and price changes are exactly the consecutive
version pairs with different prices."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake.operators import gold, history, quality
from tests.builders import listings

observation = st.tuples(
    st.integers(1, 8),                                   # day
    st.sampled_from(["P1", "P2"]),                       # product
    st.sampled_from(["I1", "I2", "I3"]),                 # item
    st.sampled_from([Decimal("10.00"), Decimal("10.01"), Decimal("12.00")]),
    st.sampled_from([None, Decimal("15.00")]),           # original price
    st.sampled_from([None, True, False]),                # free shipping
)


def build(spark, obs):
    seen, rows = set(), []
    for day, p, i, price, orig, free in obs:
        if (day, p, i) in seen:
            continue
        seen.add((day, p, i))
        rows.append((dt.date(2026, 3, day), p, i, price, orig, free))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=25))
def test_history_properties(spark, obs):
    rows = build(spark, obs)
    lst = listings(spark, rows)
    scd = history.scd_listing_prices(lst).cache()
    assert quality.check_scd_single_current(scd).count() == 0
    assert quality.check_scd_no_overlap(scd).count() == 0
    assert quality.check_scd_coverage(lst, scd).count() == 0
    shuffled = history.scd_listing_prices(listings(spark, list(reversed(rows))))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, scd.collect()))
    versions = sorted((r.product_id, r.item_id, r.version_n, r.price, r.valid_from) for r in scd.collect())
    expected = {
        (a[0], a[1], b[2])
        for a, b in zip(versions, versions[1:])
        if a[:2] == b[:2] and b[2] == a[2] + 1 and a[3] != b[3]
    }
    got = {(r.product_id, r.item_id, int(r.price_change_id.rsplit("|", 1)[1])) for r in gold.fct_price_changes(scd).collect()}
    assert got == expected
    assert sum(r.days_observed for r in scd.collect()) == len(rows)
