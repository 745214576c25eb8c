"""Product selection: which catalog products to track, from landed search pages, catalog
details, seller-availability probes and the watchlist (ordered rules and pinned refs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.attributes import attribute_array, last_attribute
from pricelake.functions.keys import latest_per_key
from pricelake.functions.text import strip_whitespace
from pricelake.operators.silver import DETAIL, ITEMS, SEARCH, latest_first, parsed_payload
from pricelake.session import materialize

DEFAULT_QUOTA = 10
WALK_FACTOR = 3  # a rule looks at no more than 3 x quota of its matches
PAGE_OFFSETS = [0, 30, 60, 90]  # four result pages of 30
SITE_ID = "MLA"
ACTIVE = "active"
PIN_GROUP = "favoritos"
FLAGS = "(?iU)"  # case-insensitive, Unicode-aware word and class matching


def resolve_product_refs(pins: DataFrame) -> DataFrame:
    """Normalise pinned refs (ids or links) to product ids, or give a reject reason.

    A bare id (three letters and digits, any case, padded) is upper-cased; a link gives the
    first id after '/p/'; a listing page (XXX-digits) is 'listing_link'; else 'unrecognised'.
    """
    v = strip_whitespace(F.col("ref"))
    bare = F.upper(v).rlike(r"^[A-Z]{3}[0-9]+$")
    linked = v.rlike(r"/p/[A-Z]{3}[0-9]+")
    product_id = (
        F.when(bare, F.upper(v))
        .when(linked, F.regexp_extract(v, r"/p/([A-Z]{3}[0-9]+)", 1))
    )
    reason = F.when(product_id.isNotNull(), F.lit(None).cast("string")).when(
        v.rlike(r"(^|/)[A-Z]{3}-[0-9]+"), F.lit("listing_link")
    ).otherwise(F.lit("unrecognised"))
    return pins.select("priority", "ref", product_id.alias("product_id"), reason.alias("reject_reason"), "pin_group")


def _search_params(params: Column) -> list[Column]:
    v = F.try_parse_json(params)
    return [
        F.try_variant_get(v, "$.q", "string").alias("_q"),
        F.try_variant_get(v, "$.site_id", "string").alias("_site"),
        F.try_variant_get(v, "$.status", "string").alias("_status"),
        F.try_variant_get(v, "$.domain_id", "string").alias("_domain"),
        F.try_variant_get(v, "$.offset", "int").alias("_offset"),
    ]


def search_candidates(bronze: DataFrame, rules: DataFrame, run_id: str | Column) -> DataFrame:
    """A run's landed search pages flattened into ranked candidates per rule.

    A page belongs to a rule by query text, site, active status and (null-safe) domain.
    Only offsets 0, 30, 60 and 90 count; a page landed twice keeps its latest copy.
    rank = offset + position in the page; results without an id are dropped.
    """
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    pages = bronze.filter(
        (F.col("endpoint") == SEARCH) & (F.col("status") == 200) & (F.col("run_id") == rid)
    ).select("id", "fetched_at", "payload", *_search_params(F.col("params")))
    pages = pages.filter(F.col("_offset").isin(PAGE_OFFSETS))
    r = rules.select(
        "priority", F.col("name").alias("rule_name"), F.col("query").alias("_rq"),
        F.col("domain_id").alias("_rd"),
    )
    owned = pages.join(
        r,
        (pages["_q"] == r["_rq"]) & pages["_domain"].eqNullSafe(r["_rd"])
        & (pages["_site"] == F.lit(SITE_ID)) & (pages["_status"] == F.lit(ACTIVE)),
    )
    latest = latest_per_key(owned, ["priority", "_offset"], latest_first())
    results = latest.select(
        "priority",
        "rule_name",
        "_offset",
        F.posexplode(F.try_variant_get(parsed_payload("payload"), "$.results", "array<variant>")).alias("pos", "x"),
    )
    x = F.col("x")
    rows = results.select(
        "priority",
        "rule_name",
        (F.col("_offset") + F.col("pos")).cast("int").alias("rank"),
        F.try_variant_get(x, "$.id", "string").alias("product_id"),
        F.try_variant_get(x, "$.name", "string").alias("name"),
        F.try_variant_get(x, "$.domain_id", "string").alias("domain_id"),
        last_attribute(attribute_array(x), "MODEL").alias("model"),
    )
    return rows.filter(F.col("product_id").isNotNull() & (F.col("product_id") != ""))


def _pattern_test(text: Column, pattern: Column) -> Column:
    return F.regexp_like(text, F.concat(F.lit(FLAGS), pattern))


def _no_pattern(pattern: Column) -> Column:
    return pattern.isNull() | (pattern == "")


def validate_rule_patterns(rules: DataFrame) -> None:
    """Fail early, before any other work, if a rule's include or exclude does not compile."""
    probe = F.lit("")
    checks = rules.select(
        F.when(~_no_pattern(F.col("include")), _pattern_test(probe, F.col("include"))).alias("i"),
        F.when(~_no_pattern(F.col("exclude")), _pattern_test(probe, F.col("exclude"))).alias("e"),
    )
    # Counted apart: an "or" would not compile the second pattern once the first has answered.
    checks.agg(F.count_if("i"), F.count_if("e")).first()


def match_watchlist(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Test each candidate's 'model name' text against its rule's include and exclude.

    Both are case-insensitive regular expressions found anywhere in the text; a null or
    empty pattern imposes nothing. All patterns are compiled first, so one that does not compile
    fails the job even if no candidate would ever be held against it.
    """
    validate_rule_patterns(rules)
    r = rules.select("priority", F.col("include").alias("_inc"), F.col("exclude").alias("_exc"))
    joined = candidates.join(r, "priority")
    text = F.concat_ws(
        " ",
        F.when(F.col("model") != "", F.col("model")),
        F.when(F.col("name") != "", F.col("name")),
    )
    inc, exc = F.col("_inc"), F.col("_exc")
    matched = (_no_pattern(inc) | _pattern_test(text, inc)) & (_no_pattern(exc) | ~_pattern_test(text, exc))
    return joined.select(
        "priority", "rule_name", "rank", "product_id", "name", "domain_id",
        F.coalesce(matched, F.lit(False)).alias("matched"),
    )


def latest_details(bronze: DataFrame) -> DataFrame:
    """Name and domain of each product's latest 200 detail; ``name`` is '' when the body has
    none, ``detail_name`` keeps that as null."""
    details = bronze.filter((F.col("endpoint") == DETAIL) & (F.col("status") == 200)).select(
        "id", "product_id", "fetched_at", "payload"
    )
    latest = latest_per_key(details, ["product_id"], latest_first())
    v = parsed_payload("payload")
    name = F.try_variant_get(v, "$.name", "string")
    return latest.select(
        "product_id",
        F.coalesce(name, F.lit("")).alias("name"),
        name.alias("detail_name"),
        F.try_variant_get(v, "$.domain_id", "string").alias("domain_id"),
    )


def pinned_products(refs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Pinned products with a 200 catalog detail, each under its first pin's group."""
    pins = refs.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min_by(F.struct("priority", "pin_group"), "priority").alias("_pin")
    )
    return pins.join(latest_details(bronze).drop("detail_name"), "product_id").select(
        "product_id",
        "name",
        "domain_id",
        F.coalesce(F.col("_pin.pin_group"), F.lit(PIN_GROUP)).alias("search"),
        F.col("_pin.priority").alias("priority"),
    )


def _rule_walk(cands: DataFrame, claims: DataFrame) -> DataFrame:
    """One pass of every rule's walk given earlier rules' claims from the previous pass.

    ``cands`` are each rule's first 3q matches with ``pos``, ``quota``, ``pinned``, ``avail``
    and ``first_seen`` (first occurrence within the rule). ``claims`` holds
    (product_id, priority) claimed in the previous pass.
    """
    first_claim = claims.groupBy("product_id").agg(F.min("priority").alias("_first_claim"))
    c = cands.join(first_claim, "product_id", "left")
    claimed_before = F.col("pinned") | F.coalesce(F.col("_first_claim") < F.col("priority"), F.lit(False))
    fresh = ~claimed_before & F.col("first_seen")
    took = fresh & F.col("avail")
    w = Window.partitionBy("priority").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    walked = c.withColumn("_fresh", fresh).withColumn("_took", took).withColumn(
        "_before", F.coalesce(F.sum(F.col("_took").cast("int")).over(w), F.lit(0))
    ).filter(F.col("_before") < F.col("quota"))
    return walked.filter(F.col("_fresh")).drop("_first_claim", "_before", "_fresh")


def select_tracked_products(
    matched: DataFrame,
    availability: DataFrame,
    bronze: DataFrame,
    rules: DataFrame,
    refs: DataFrame,
) -> DataFrame:
    """Choose the products to track: pins first, then each rule in priority order greedily
    takes up to its quota of unclaimed matches that have sellers.

    A rule walks at most its first 3 x quota matches by rank; a claimed match is skipped, an
    unclaimed one is claimed and taken if its availability probe is 200. Rule n depends on
    what rules before it claimed, so the walk is computed for all rules at once and then
    repeated for those rules whose candidates an earlier rule has claimed or given up since.
    After pass k the first k rules are exact; when no rule is left to repeat, the result is the
    greedy one. Each pass is written to the shared checkpoint folder, which keeps every plan short.
    """
    spark = matched.sparkSession
    pinned_ids = refs.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    quotas = rules.select("priority", F.coalesce(F.col("max_products"), F.lit(DEFAULT_QUOTA)).alias("quota"))
    by_rank = Window.partitionBy("priority").orderBy("rank")
    per_product = Window.partitionBy("priority", "product_id").orderBy("rank")
    ok = availability.filter(F.col("status") == 200).select("product_id", F.lit(True).alias("_ok"))
    cands = (
        matched.filter(F.col("matched"))
        .join(quotas, "priority")
        .withColumn("pos", F.row_number().over(by_rank))
        .filter(F.col("pos") <= F.col("quota") * WALK_FACTOR)
        .withColumn("first_seen", F.row_number().over(per_product) == 1)
        .join(pinned_ids.withColumn("pinned", F.lit(True)), "product_id", "left")
        .join(ok, "product_id", "left")
        .select(
            "priority", "rule_name", "rank", "product_id", "name", "domain_id", "quota", "pos",
            "first_seen", F.coalesce(F.col("pinned"), F.lit(False)).alias("pinned"),
            F.coalesce(F.col("_ok"), F.lit(False)).alias("avail"),
        )
    )
    cands = materialize(cands, "discovery-candidates")
    claim = ["product_id", "priority"]
    walk = materialize(_rule_walk(cands, spark.createDataFrame([], "product_id string, priority bigint")), "discovery-walk")
    changed = walk.select(claim)
    while True:
        # Only rules after a changed claim that rank the same product can walk differently now.
        later = cands.select(claim).join(changed.withColumnRenamed("priority", "by"), "product_id").where("priority > by")
        affected = materialize(later.select("priority").distinct(), "discovery-rules")
        if not affected.limit(1).count():
            break
        again = materialize(_rule_walk(cands.join(affected, "priority", "left_semi"), walk.select(claim)), "discovery-walk")
        before, now = walk.join(affected, "priority", "left_semi").select(claim), again.select(claim)
        changed = materialize(before.exceptAll(now).unionAll(now.exceptAll(before)), "discovery-changes")
        walk = materialize(walk.join(affected, "priority", "left_anti").unionByName(again), "discovery-walk")
    taken = walk.filter(F.col("avail"))
    names = latest_details(bronze).select("product_id", F.col("detail_name").alias("_detail_name"))
    picked = taken.join(names, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("_detail_name"), F.col("name"), F.lit("")).alias("name"),
        "domain_id",
        F.col("rule_name").alias("search"),
        F.lit(1).alias("_phase"),
        "priority",
        "rank",
    )
    pins = pinned_products(refs, bronze).select(
        "product_id", "name", "domain_id", "search", F.lit(0).alias("_phase"), "priority",
        F.lit(0).alias("rank"),
    )
    # Picks are numbered per rule and moved up by the totals of earlier rules, one row per rule.
    chosen = materialize(pins.unionByName(picked), "discovery-chosen")
    turn = ["_phase", "priority"]
    earlier = Window.orderBy(*turn).rowsBetween(Window.unboundedPreceding, -1)
    totals = chosen.groupBy(*turn).agg(F.count(F.lit(1)).alias("_n"))
    before = totals.select(*turn, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*turn).orderBy("rank"))
    return chosen.join(before, turn).select(
        "product_id", "name", "domain_id", "search", (F.col("_before") + place).cast("int").alias("pick_order")
    )


def discovery_preview(selection: DataFrame, matched: DataFrame, availability: DataFrame, names: int = 15) -> DataFrame:
    """Dry-run report per watch group: products kept and their seller totals, plus each
    rule's rejected candidates (count and the first ``names`` names by rank)."""
    kept = (
        selection.join(availability.select("product_id", "sellers"), "product_id", "left")
        .groupBy("search")
        .agg(F.count(F.lit(1)).alias("kept"), F.sum(F.coalesce(F.col("sellers"), F.lit(0))).alias("sellers"))
    )
    rejected_rows = matched.filter(~F.col("matched")).select(F.col("rule_name").alias("search"), "rank", "name")
    counts = rejected_rows.groupBy("search").agg(F.count(F.lit(1)).alias("rejected"))
    first_names = (
        rejected_rows.withColumn("_rn", F.row_number().over(Window.partitionBy("search").orderBy("rank")))
        .filter(F.col("_rn") <= names)
        .groupBy("search")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "name"))).alias("_n"))
        .select("search", F.transform("_n", lambda s: s["name"]).alias("rejected_names"))
    )
    rejected = counts.join(first_names, "search", "left")
    return kept.join(rejected, "search", "full").select(
        "search",
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.col("sellers"), F.lit(0)).cast("bigint").alias("sellers"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce(F.col("rejected_names"), F.array().cast("array<string>")).alias("rejected_names"),
    ).orderBy("search")


def registry_staleness(
    tracked: DataFrame, fingerprint: str | Column, now: dt.datetime | Column, max_age_days: int = 7
) -> DataFrame:
    """Whether the registry needs a fresh discovery: empty, a different watchlist
    fingerprint on any row, or an oldest refresh strictly older than max_age_days."""
    fp = F.lit(fingerprint) if isinstance(fingerprint, str) else fingerprint
    now_c = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    agg = tracked.agg(
        F.count(F.lit(1)).alias("products"),
        F.min("refreshed_at").alias("oldest_refresh"),
        F.bool_or(~F.col("watchlist_fingerprint").eqNullSafe(fp)).alias("_other_fp"),
    )
    too_old = (F.unix_micros(now_c) - F.unix_micros(F.col("oldest_refresh"))) > F.lit(max_age_days * 86_400_000_000)
    due = (F.col("products") == 0) | F.coalesce(F.col("_other_fp"), F.lit(False)) | F.coalesce(too_old, F.lit(False))
    return agg.select("products", "oldest_refresh", due.alias("due"))


def watchlist_fingerprint(rules: DataFrame, pins: DataFrame) -> Column:
    """First 16 hex digits of a SHA-256 over the watchlist's rules and pins, order-free.

    Each row is hashed on its own; only the row hashes (one per configured rule or pin)
    are combined.
    """
    rule_rows = rules.select(
        F.sha2(F.to_json(F.struct(F.lit("rule").alias("t"), *rules.columns)), 256).alias("h")
    )
    pin_rows = pins.select(F.sha2(F.to_json(F.struct(F.lit("pin").alias("t"), *pins.columns)), 256).alias("h"))
    hashes = rule_rows.unionByName(pin_rows)
    return hashes.select(
        F.substring(F.sha2(F.array_join(F.sort_array(F.collect_list("h")), ""), 256), 1, 16)
    ).scalar()


def pending_price_fetches(tracked: DataFrame, bronze: DataFrame, run_id: str | Column) -> DataFrame:
    """Tracked products with no price response in the run, whatever its status."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    fetched = bronze.filter((F.col("run_id") == rid) & (F.col("endpoint") == ITEMS)).select("product_id")
    return tracked.join(fetched, "product_id", "left_anti").select("product_id", "name")


def run_coverage(bronze: DataFrame) -> DataFrame:
    """Per run: products priced, those whose latest answer succeeded, the rest, and listings."""
    prices = bronze.filter(F.col("endpoint") == ITEMS).select(
        "id", "run_id", "product_id", "status", "fetched_at", "payload"
    )
    latest = latest_per_key(prices, ["run_id", "product_id"], latest_first())
    ok = (F.col("status") >= 200) & (F.col("status") < 300)
    results = F.try_variant_get(parsed_payload("payload"), "$.results", "array<variant>")
    listings = F.when(ok & results.isNotNull(), F.size(results)).otherwise(F.lit(0))
    return latest.groupBy("run_id").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_if(ok).alias("products_with_sellers"),
        F.count_if(~ok).alias("products_without_sellers"),
        F.sum(listings).cast("bigint").alias("listings"),
    )


def latest_search_run(bronze: DataFrame) -> Column:
    """run_id of the most recent run that landed search pages (scalar subquery)."""
    pages = bronze.filter(F.col("endpoint") == SEARCH)
    return pages.select(F.max_by("run_id", F.struct("fetched_at", "id"))).scalar()
