"""Quality rules with cutoffs calibrated per stratum to bound the false rejection rate.

A fixed base rule is applied first. Cutoffs are then calibrated on the documents that pass it,
following Angelopoulos et al., "Learn then test", 2021:

1. Estimate an initial limit for each rule and stratum from a quarter of the labelled documents.
2. Use the rest as a holdout. Scale all of a stratum's limits by each leniency factor, most lenient
   first, and run an exact binomial test on the false rejections. Testing stops at the first
   failure, and the error budget is split equally across strata.
3. Select the certified leniency level with the fewest misclassifications on the holdout.

If the labelled documents are a random sample, then with probability ``1 - error`` the combined
rules reject at most ``max_false_rejection`` of the good documents in every stratum.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    size,
    stddev_pop,
    struct,
    when,
)

from hingeline.functions.randomness import is_sampled
from hingeline.llm.batches import make_row_udf
from hingeline.llm.binomial import lower_tail, upper_bound
from hingeline.llm.documents import (
    add_fields,
    null_safe_key,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from hingeline.llm.text_statistics import COUNTS, text_counts
from hingeline.operators.partitioning import lookup_join
from hingeline.workspace import scratch_tables, write_and_reread

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class QualityRule(NamedTuple):
    """An upper limit on the ratio ``count / per``; the limit is never set below ``tightest``."""

    name: str
    count: str
    per: str
    tightest: float

    def ratio(self) -> Column:
        return col(self.count) / greatest(self.per, lit(1))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.25),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.2),
    QualityRule("long_words", "word_chars", "n_words", 8.0),
    QualityRule("short_words", "n_words", "word_chars", 0.3),
)
# Candidate multipliers for relaxing a stratum's limits, one per leniency level.
LENIENCY_FACTORS = tuple(2 ** (level / 4) for level in range(25))

_PROPOSAL_FRACTION = 0.25
_PROPOSAL_DEVIATIONS = 3
_CERTIFICATE_SCHEMA = (
    "leniency double, n_good long, n_good_rejected long, risk_bound double"
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` for each full text and a ``base_failed`` flag (too short or repetitive).

    Null, empty and blank texts have no words and fail. Duplicate rows get identical metrics, empty
    input returns an empty DataFrame, and existing output columns are overwritten.
    """
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return add_fields(docs, text_counts(text_bytes())).withColumn("base_failed", failed)


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Return one row per labelled stratum with its per-rule ``cutoffs`` and holdout statistics.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values are ignored, and
    conflicting labels resolve to good. Rows are deduplicated, and null is its own stratum. If there
    are too few labels to certify any leniency level, the cutoffs are infinite and reject nothing.
    """
    if not (0 < max_false_rejection < 1 and 0 < error < 1):
        raise ValueError(
            "max_false_rejection and error must lie strictly between 0 and 1"
        )
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") == 1).alias("is_good"))
    eligible = metrics.filter(~col("base_failed"))
    eligible = eligible.select(
        "doc_id", null_safe_key(stratum).alias("key"), *COUNTS
    ).distinct()
    is_good = col("is_good")
    is_train = is_sampled(col("doc_id"), "propose", _PROPOSAL_FRACTION)

    with scratch_tables(metrics.sparkSession) as materialize:
        labelled = materialize(eligible.join(doc_labels, "doc_id"))
        limits = materialize(
            labelled.groupBy("key").agg(_proposed_limits(is_good & is_train))
        )
        certify = partial(
            _certify_leniency, max_false_rejection, error / max(limits.count(), 1)
        )
        certified = (
            lookup_join(labelled.filter(~is_train), limits, ["key"])
            .groupBy("key", "limits", _first_passing_level().alias("rung"))
            .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
            .groupBy("key", "limits")
            .agg(collect_list(struct("rung", "good", "bad")).alias("rungs"))
            .select(
                "key",
                "limits",
                make_row_udf(certify, _CERTIFICATE_SCHEMA)("rungs").alias("chosen"),
            )
        )
        cutoffs = _scale_limits(col("chosen.leniency")).alias("cutoffs")
        return write_and_reread(
            certified.select(col("key.value").alias("stratum"), cutoffs, "chosen.*")
        )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``broken_rules`` (violated rule names) and ``kept`` (passes the base and all other rules).

    A ratio equal to its cutoff passes, and strata without cutoffs are subject only to the base
    rule. Existing output columns are overwritten.
    """
    wrapped = wrap_rows(
        metrics, null_safe_key(stratum).alias("key"), *COUNTS, "base_failed"
    )
    lookup = cutoffs.select(null_safe_key("stratum").alias("key"), "cutoffs")
    violations = _violated_rules(col("cutoffs"))
    passes_rules = ~col("base_failed") & (size(violations) == 0)
    joined = lookup_join(wrapped, lookup, ["key"], "left")
    return unwrap_rows(
        joined, violations.alias("broken_rules"), passes_rules.alias("kept")
    )


def _proposed_limits(sample_filter: Column) -> Column:
    """Estimate each rule's initial limit from sampled good documents, floored at ``tightest``."""

    def estimate_limit(rule: QualityRule) -> Column:
        ratio = when(sample_filter, rule.ratio())
        upper_limit = avg(ratio) + _PROPOSAL_DEVIATIONS * stddev_pop(ratio)
        return greatest(F.round(upper_limit, 4), lit(rule.tightest)).alias(rule.name)

    return struct(*map(estimate_limit, RULES)).alias("limits")


def _scale_limits(factor: Column) -> Column:
    return struct(
        *((col("limits")[rule.name] * factor).alias(rule.name) for rule in RULES)
    )


def _violated_rules(cutoffs: Column) -> Column:
    names = (when(rule.ratio() > cutoffs[rule.name], rule.name) for rule in RULES)
    return array_compact(array(*names))


def _first_passing_level() -> Column:
    factors = lit(list(LENIENCY_FACTORS))
    failed = F.filter(
        factors, lambda factor: size(_violated_rules(_scale_limits(factor))) > 0
    )
    return size(failed)


def _certify_leniency(risk: float, error: float, rungs: list[dict]) -> tuple:
    """Select a stratum's leniency from its good and bad document counts by first passing level."""
    good_counts, bad_counts = np.zeros((2, len(LENIENCY_FACTORS) + 1), np.int64)
    for row in rungs:
        good_counts[row["rung"]], bad_counts[row["rung"]] = row["good"], row["bad"]
    n_good = int(good_counts.sum())
    false_rejects = n_good - np.cumsum(good_counts)[:-1]
    min_level = len(LENIENCY_FACTORS)
    while min_level and lower_tail(false_rejects[min_level - 1], n_good, risk) <= error:
        min_level -= 1
    if min_level == len(LENIENCY_FACTORS):
        return float("inf"), n_good, 0, 0.0
    level = min_level + int(
        np.argmin((false_rejects + np.cumsum(bad_counts)[:-1])[min_level:])
    )
    return (
        LENIENCY_FACTORS[level],
        n_good,
        int(false_rejects[level]),
        upper_bound(false_rejects[level], n_good, error),
    )
