"""Product discovery when the registry is stale, replacing the registry whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame

from pricelake.operators import discovery
from pricelake.sources.registry import replace_tracked_products


def discover(bronze: DataFrame, rules: DataFrame, pins: DataFrame, availability: DataFrame,
             run_id: str | Column | None = None) -> DataFrame:
    """The selection that a discovery over the run's landed search pages makes."""
    rid = discovery.latest_search_run(bronze) if run_id is None else run_id
    candidates = discovery.search_candidates(bronze, rules, rid)
    matched = discovery.match_watchlist(candidates, rules)
    refs = discovery.resolve_product_refs(pins)
    return discovery.select_tracked_products(matched, availability, bronze, rules, refs)


def refresh_tracked_products(bronze: DataFrame, rules: DataFrame, pins: DataFrame, availability: DataFrame,
                             tracked: DataFrame, fingerprint: str, now: dt.datetime, path: str,
                             max_age_days: int = 7) -> DataFrame:
    """Replace the registry at ``path`` with a fresh discovery if it is due, else keep it.

    Rule patterns are validated before any other work; staleness is checked next.
    """
    discovery.validate_rule_patterns(rules)
    due = discovery.registry_staleness(tracked, fingerprint, now, max_age_days).first()["due"]
    if not due:
        return tracked
    chosen = discover(bronze, rules, pins, availability)
    return replace_tracked_products(chosen, fingerprint, now, path).select(
        "product_id", "name", "domain_id", "search", "refreshed_at", "watchlist_fingerprint"
    )
