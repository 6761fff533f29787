"""Allow or block pages by URL.

Rules label the URLs they match. Those URLs are also the training data for two character-level
language models (`url_model`) that classify the rest. One in five labelled URLs is held out to
calibrate the log-likelihood ratio as a probability.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from farelake.llm.logistic import Calibration, fit_calibration
from farelake.llm.url_model import NGRAM_ORDER, count_ngrams, compute_log_ratios
from farelake.runtime.scratch import materialize

HOLDOUT_ONE_IN = 5
# Log ratios stay within a few tens of zero, so rounding leaves few distinct values.
CALIBRATION_DIGITS = 2
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` and its `verdict`.

    Both are null if no rule matches; ties go to the rule listed first. A null URL, or one
    without `://`, has an empty host and path.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    best_match = coalesce(*map(_match_rule, longest_first), no_match)
    return parsed.withColumn("winner", best_match).select(*parsed.columns, "winner.*")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    min_probability: float = 0.5,
    order: int = NGRAM_ORDER,
) -> DataFrame:
    """Return the `apply_rules` rows, each with a `verdict`, `log_ratio` and `allow_probability`.

    A page that matches no rule is allowed if its probability is at least `min_probability`. The
    probability is 0.5 unless the rules yield training examples of both verdicts. URLs are
    deduplicated for training, and null URLs are treated as empty. Every input row gets a result.
    """
    rule_results = apply_rules(pages, rules).withColumn(
        "address", coalesce("url", lit(""))
    )
    accepted = (col("verdict") == "allow").alias("accepted")
    urls = materialize(
        rule_results.select(col("address").alias("url"), accepted).distinct(), "urls"
    )
    labelled = urls.filter("accepted IS NOT NULL")
    is_holdout = pmod(xxhash64("url"), lit(HOLDOUT_ONE_IN)) == 0
    training = labelled.filter(~is_holdout)
    has_both_classes = training.select("accepted").distinct().count() == 2
    models = count_ngrams(training.filter(lit(has_both_classes)), order)
    scored = materialize(compute_log_ratios(urls, models), "url-ratios")

    calibration = _calibrate(
        labelled.filter(is_holdout & has_both_classes).join(scored, "url")
    )
    probability = 1 / (1 + exp(-calibration.log_odds(col("log_ratio"))))
    predicted_verdict = when(probability >= min_probability, "allow").otherwise("block")
    scored_pages = rule_results.join(
        scored.withColumnRenamed("url", "address"), "address"
    ).drop("address")
    return scored_pages.withColumns(
        {
            "verdict": coalesce("verdict", predicted_verdict),
            "allow_probability": probability,
        }
    )


def _match_rule(rule: Rule) -> Column:
    host_matches = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
        "verdict"
    )
    return when(host_matches & col("path").startswith(rule.path), struct(*fields))


def _calibrate(holdout: DataFrame) -> Calibration:
    counts = holdout.groupBy(
        F.round("log_ratio", CALIBRATION_DIGITS).alias("ratio")
    ).agg(count_if("accepted"), count_if(~col("accepted")))
    return fit_calibration(
        *(column.to_numpy() for column in counts.toArrow().sort_by("ratio"))
    )
