"""Character-level language models of accepted and rejected URLs, stored as count tables.

Both are variable-order Markov models with Witten-Bell smoothing: a context gets more weight when
it is frequent and has few distinct continuations, and the remaining weight goes to the next
shorter context. Training and scoring use only aggregations and joins, so model size can scale
with the crawl.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from farelake.runtime.scratch import materialize

NGRAM_ORDER = 5
COMMON_NGRAM_LIMIT = 20_000
CLASSES = ("accepted", "rejected")
START, END = "\x02", "\x03"
# Uniform prior probability of a character.
UNSEEN_CHAR_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class UrlModels:
    """Per-class counts for each `gram` and continuation statistics for each `context`."""

    order: int
    grams: DataFrame
    contexts: DataFrame


def count_ngrams(labelled: DataFrame, order: int = NGRAM_ORDER) -> UrlModels:
    """Count all n-grams of up to `order` characters in `url`, by the boolean `accepted` label."""
    full_ngrams = (
        _repartition_urls(labelled)
        .select(_explode_ngrams(order), "accepted")
        .groupBy("gram")
    )
    full_ngrams = full_ngrams.agg(
        count_if("accepted").alias("accepted"),
        count_if(~col("accepted")).alias("rejected"),
    )
    ngrams = full_ngrams.select(
        explode(_suffixes(order)).alias("gram"), *CLASSES
    ).groupBy("gram")
    ngrams = materialize(
        ngrams.agg(*(F.sum(label).alias(label) for label in CLASSES)), "url-grams"
    )
    contexts = ngrams.groupBy(_context(col("gram")).alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in CLASSES),
    )
    return UrlModels(order, ngrams, materialize(contexts, "url-contexts"))


def compute_log_ratios(
    urls: DataFrame, models: UrlModels, common_grams: int = COMMON_NGRAM_LIMIT
) -> DataFrame:
    """Compute the `log_ratio` of each `url`. The input URLs must be distinct.

    This is the per-character log-likelihood under the accepted model minus that under the rejected
    model. The end marker counts as a character, so an empty URL also has a ratio.
    """
    url_ngrams = _repartition_urls(urls).select(
        _url_key().alias("key"), _explode_ngrams(models.order)
    )
    ratios = materialize(
        _compute_ngram_log_ratios(url_ngrams.groupBy("gram").count(), models),
        "gram-ratios",
    )
    # Broadcast the most frequent n-grams to avoid skew in the shuffle join.
    common = broadcast(ratios.orderBy(desc("count"), "gram").limit(common_grams))
    rare = url_ngrams.join(common, "gram", "left_anti").join(ratios, "gram")
    # Use decimals so the result does not depend on summation order.
    mean = avg(col("ratio").cast("decimal(12, 8)")).cast("double").alias("log_ratio")
    means = url_ngrams.join(common, "gram").union(rare).groupBy("key").agg(mean)
    return urls.join(means, _url_key() == col("key")).select("url", "log_ratio")


def _repartition_urls(urls: DataFrame) -> DataFrame:
    """Set an explicit partition count, since URLs are much smaller than their exploded n-grams."""
    return urls.repartition(
        int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")), "url"
    )


def _compute_ngram_log_ratios(full_ngrams: DataFrame, models: UrlModels) -> DataFrame:
    """Compute the log ratio of the two smoothed probabilities of each n-gram's last character."""
    exploded_suffixes = posexplode(_suffixes(models.order)).alias("level", "gram")
    suffixes = full_ngrams.select(
        col("gram").alias("longest"), "count", exploded_suffixes
    )
    suffix_counts = (
        suffixes.withColumn("context", _context(col("gram")))
        .join(models.grams, "gram", "left")
        .join(models.contexts, "context", "left")
        .fillna(0)
    )
    count_columns = [
        f"{label}{suffix}" for label in CLASSES for suffix in ("", "_total", "_kinds")
    ]
    levels = sort_array(collect_list(struct("level", *count_columns)))
    ratio = log(
        _smoothed_probability(levels, "accepted")
        / _smoothed_probability(levels, "rejected")
    )
    return suffix_counts.groupBy(col("longest").alias("gram"), "count").agg(
        ratio.alias("ratio")
    )


def _smoothed_probability(levels: Column, label: str) -> Column:
    def interpolate(backoff_prob: Column, level: Column) -> Column:
        total = level[f"{label}_total"]
        n_distinct = level[f"{label}_kinds"]
        return coalesce(
            try_divide(level[label] + n_distinct * backoff_prob, total + n_distinct),
            backoff_prob,
        )

    return aggregate(levels, lit(UNSEEN_CHAR_PROBABILITY), interpolate)


def _url_key() -> Column:
    """Hash the URL into a join key, to avoid copying the full URL to every n-gram row."""
    return xxhash64("url")


def _explode_ngrams(order: int) -> Column:
    """Explode `url` into the n-grams ending at each character and at the end marker."""
    padded = concat(lit(START * (order - 1)), coalesce("url", lit("")), lit(END))
    # Use a regex because each positional substring would rescan a long URL from the start.
    pattern = f"(?s)(?=(.{{{order}}}))."
    return explode(regexp_extract_all(padded, lit(pattern), 1)).alias("gram")


def _suffixes(order: int) -> Column:
    return array(*(right("gram", lit(length)) for length in range(1, order + 1)))


def _context(ngram: Column) -> Column:
    return left(ngram, F.length(ngram) - 1)
