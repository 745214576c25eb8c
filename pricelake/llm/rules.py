"""Quality rules that people can read, learned as a decision list from labelled documents.

Sequential covering finds one rule after the other. A rule is a conjunction of thresholds on
statistics of a text. It grows by the condition that gains most on one part of the labelled
documents, is pruned back on the other part, and is kept if it is precise enough there; the
documents it covers are set aside before the next one is sought. The list becomes one ordered
conditional expression. Spark counts; only histograms of the statistics reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 3
FEATURES = ["n_words", "word_length", "symbol_share", "mark_share", "upper_share", "digit_share", "repeat_share", "line_repeat_share"]

QUANTILES = 24
MAX_RULES, MAX_CONDITIONS = 12, 4
MIN_PRECISION = 0.9


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text; a null or blank text has zeros.

    ``word_chars`` counts characters in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that equal an earlier line, and ``n_repeat_words`` the words inside runs of
    three that stand twice or more in the text. Runs are told apart by a 64-bit hash: two of a
    text of 100,000 words agree by chance once in some billion texts.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(VISIBLE))
    read = docs.select(
        "doc_id",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        lines.alias("lines"),
        *[F.regexp_count(text, F.lit(kind)).cast("long").alias(name) for name, kind in
          [("n_symbols", "[#*$%&|<>]"), ("n_marks", "[!?;:]"), ("n_upper", "[A-Z]"), ("n_digits", "[0-9]")]],
    )
    words = F.col("words")
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("run"), at.alias("at")),
    )
    counted = read.select(
        "*", F.size("words").cast("long").alias("n_words"), _sum(F.transform("words", F.char_length)).alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(runs).alias("runs"),
    ).drop("words", "lines")
    # Equal runs are neighbours once sorted; back in order of place, each covers up to the next.
    beside = lambda run, at: (run["run"] == F.get("runs", at - 1)["run"]) | (run["run"] == F.get("runs", at + 1)["run"])
    places = F.sort_array(F.transform(F.filter("runs", lambda run, at: F.coalesce(beside(run, at), F.lit(False))), lambda run: run["at"]))
    placed = counted.withColumn("places", places).drop("runs")
    covered = F.transform("places", lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW_WORDS))))
    return placed.withColumn("n_repeat_words", _sum(covered)).drop("places")


def with_features(statistics: DataFrame) -> DataFrame:
    """The statistics with the shares that rules are made of; a share of nothing is 0."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return statistics.select(
        "*", share("word_chars", "n_words").alias("word_length"), share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_marks", "n_words").alias("mark_share"), share("n_upper", "word_chars").alias("upper_share"),
        share("n_digits", "word_chars").alias("digit_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("line_repeat_share"),
    )


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic: at least ``threshold``, or below it."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all of a rule's conditions hold."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def passes(rules: list[Rule]) -> Column:
    """The decision list as one conditional: the first rule that holds rejects, else the text passes."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(holds(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def _thresholds(rows: DataFrame, features: list[str]) -> dict[str, list[float]]:
    """Candidate thresholds: quantiles of each statistic among bad and among good documents."""
    steps = [k / QUANTILES for k in range(1, QUANTILES)]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(F.col(f).cast("double"), steps, 10_000).alias(f) for f in features])
    # At most two rows come back, whatever the size of the table.
    per_class = found.collect()
    return {f: sorted({v for r in per_class for v in r[f]}) for f in features}


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information that a narrower rule gains about the bad documents it still covers."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition with the largest gain, from one histogram of every statistic."""
    def bin_of(feature: str) -> Column:
        return F.size(F.filter(F.lit(thresholds[feature]), lambda cut: cut <= F.col(feature)))

    bins = [F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin")) for f in thresholds]
    counts = rows.select("bad", F.inline(F.array(*bins))).groupBy("feature", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    found = {(r["feature"], r["bin"]): (r["bad"], r["good"]) for r in counts.collect()}
    best, best_gain = None, 1e-9
    for feature, cuts in thresholds.items():
        per_bin = [found.get((feature, b), (0, 0)) for b in range(len(cuts) + 1)]
        bad, good = (sum(x[k] for x in per_bin) for k in (0, 1))
        below_bad = below_good = 0
        for (b, g), cut in zip(per_bin, cuts, strict=False):
            below_bad, below_good = below_bad + b, below_good + g
            for at_least, covered in ((False, (below_bad, below_good)), (True, (bad - below_bad, good - below_good))):
                gain = _gain(*covered, bad, good) if bad else 0.0
                if gain > best_gain:
                    best, best_gain = Condition(feature, at_least, cut), gain
    return best


def _pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
    """The beginning of a rule that tells bad from good best on other documents, and its precision."""
    counts = rows.agg(
        *[F.count_if(holds(rule[:k]) & F.col("bad")).alias(f"bad{k}") for k in range(1, len(rule) + 1)],
        *[F.count_if(holds(rule[:k]) & ~F.col("bad")).alias(f"good{k}") for k in range(1, len(rule) + 1)],
    ).first()
    worth = {k: (counts[f"bad{k}"] - counts[f"good{k}"]) / max(counts[f"bad{k}"] + counts[f"good{k}"], 1) for k in range(1, len(rule) + 1)}
    best = max(worth, key=lambda k: (worth[k], -k))
    return rule[:best], (worth[best] + 1) / 2


def learn(labelled: DataFrame, features: list[str] = FEATURES, min_precision: float = MIN_PRECISION) -> list[Rule]:
    """Rules that find the rows marked in the boolean column ``bad``, in the order of learning.

    ``labelled`` has a ``doc_id``, by whose hash a third of the rows is kept for pruning. A rule
    counts if at least ``min_precision`` of what it covers there is bad. Without rows of both
    kinds no rule is found. The order of rows does not matter.
    """
    rows = materialize(labelled.where("bad is not null").select("bad", *features, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune")), "labelled")
    thresholds = _thresholds(rows, features)
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = rows.where(passes(rules))
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(left.where(~F.col("prune") & holds(rule)), thresholds)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        rule, precision = _pruned(rule, left.where("prune"))
        if precision < min_precision:
            break
        rules.append(rule)
    return rules
