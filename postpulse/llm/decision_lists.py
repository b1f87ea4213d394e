"""Interpretable quality rules learned from labels by sequential covering.

As in IREP and RIPPER (Cohen, 1995), each rule is grown on two thirds of the examples by adding the
threshold with the highest FOIL gain, then pruned to the prefix that scores best on the holdout
third. Covered examples are removed and the next rule is learned from the rest. Every step is a
Spark aggregation over all examples, and the result is a single CASE WHEN expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log10,
    pmod,
    when,
    xxhash64,
)

from postpulse.llm.text_statistics import FEATURES, feature_columns, fails_base_rules
from postpulse.sources.scratch import stored


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _matches_rule(
    rule: Sequence[Condition], features: dict[str, Column] | None = None
) -> Column:
    features = features or {name: col(name) for name in FEATURES}
    return reduce(and_, (condition.holds(features) for condition in rule), lit(True))


def _build_histograms(examples: DataFrame) -> dict[str, list[tuple[float, int, int]]]:
    """Return sorted ``(value, bad count, good count)`` bins for each feature.

    Values are rounded up to two significant digits, so there are at most a few hundred bins.
    """
    long_df = examples.unpivot("bad", list(FEATURES), "feature", "value")
    bin_width = F.pow(10, floor(log10(greatest("value", lit(1e-3)))) - 1)
    bin_edge = F.round(ceil(col("value") / bin_width) * bin_width, 6).alias("step")
    counts = long_df.groupBy("feature", bin_edge).agg(
        count_if("bad"), count_if(~col("bad"))
    )
    bins_by_feature = groupby(sorted(counts.collect()), lambda row: row[0])
    return {feature: [row[1:] for row in bins] for feature, bins in bins_by_feature}


def _find_best_condition(examples: DataFrame) -> tuple[Condition, int] | None:
    """Return the best condition by FOIL gain and its false positive count, or None if no gain."""
    candidates = []
    for feature, bins in _build_histograms(examples).items():
        values, bad_counts, good_counts = zip(*bins)
        total_bad = sum(bad_counts)
        total_good = sum(good_counts)
        for low, high, cum_bad, cum_good in zip(
            values, values[1:], accumulate(bad_counts), accumulate(good_counts)
        ):
            threshold = float(f"{(low + high) / 2:.3g}") if high > 1.2 * low else low
            for above, tp, fp in (
                (False, cum_bad, cum_good),
                (True, total_bad - cum_bad, total_good - cum_good),
            ):
                if tp:
                    gain = tp * log2(
                        tp / (tp + fp) * (total_bad + total_good) / total_bad
                    )
                    margin = (high - low) / high
                    candidates.append(
                        (gain, margin, Condition(feature, above, threshold), fp)
                    )
    best = max(candidates, key=lambda candidate: candidate[:2], default=None)
    return best[2:] if best and best[0] > 0 else None


def _grow_rule(examples: DataFrame, max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and (
        best := _find_best_condition(examples.filter(_matches_rule(rule)))
    ):
        condition, false_positives = best
        rule += (condition,)
        if not false_positives:
            break
    return rule


def _prune_rule(rule: Rule, examples: DataFrame, min_support: int) -> Rule:
    """Return the prefix that maximizes bad minus good matches; empty if below ``min_support``."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    weight = when(col("bad"), 1).otherwise(-1)
    scores = examples.agg(
        *(F.sum(when(_matches_rule(p), weight).otherwise(0)) for p in prefixes)
    ).first()
    best_score = max(score or 0 for score in scores)
    return prefixes[list(scores).index(best_score)] if best_score >= min_support else ()


def learn_decision_list(
    stats_df: DataFrame,
    labels: DataFrame,
    max_conditions: int = 4,
    min_support: int = 2,
) -> list[Rule]:
    """Learn ordered rejection rules from ``with_text_statistics`` output and ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (0 means bad). Null labels and ids are ignored, and a
    document with conflicting labels counts as good. Documents that fail the base rules are excluded
    from training. Training stops at the first rule that doesn't match at least ``min_support`` more
    bad than good examples in the pruning holdout set. Returns no rules if there are no labels.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("bad")).dropna()
    )
    features = [column.alias(name) for name, column in feature_columns().items()]
    is_holdout = (pmod(xxhash64("doc_id"), lit(3)) == 0).alias("held_back")
    features_df = stats_df.filter(~fails_base_rules()).select(
        "doc_id", is_holdout, *features
    )
    rules: list[Rule] = []
    with stored(features_df.join(doc_labels, "doc_id").drop("doc_id")) as examples:
        while grown_rule := _grow_rule(
            examples.filter(~col("held_back")), max_conditions
        ):
            rule = _prune_rule(grown_rule, examples.filter("held_back"), min_support)
            if not rule:
                break
            rules.append(rule)
            examples = examples.filter(~_matches_rule(rule))
    return rules


def rejecting_rule(rules: Sequence[Rule]) -> Column:
    """Return the first rule that rejects a row of statistics as a string, or null if none does."""
    features = feature_columns()
    case_expr = when(fails_base_rules(), "base rules")
    for rule in rules:
        case_expr = case_expr.when(
            _matches_rule(rule, features), " and ".join(map(str, rule))
        )
    return case_expr


def apply_decision_list(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` and ``kept``. Null and empty texts fail the base rules.

    Each row is evaluated only on its own statistics, so no shuffle is needed.
    """
    result_cols = {
        "base_failed": fails_base_rules(),
        "rejected_by": rejecting_rule(rules),
    }
    return stats_df.withColumns(result_cols).withColumn(
        "kept", col("rejected_by").isNull()
    )
