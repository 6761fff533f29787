"""Calibrated logistic regression on hashed features, trained and applied in Spark tasks.

Training rows are hash-partitioned into shards of bounded size. Each task fits a model on its
shard, and Spark averages the weights, so neither features nor texts are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from farelake.llm.arrays import row_sums
from farelake.llm.feature_matrix import INTERCEPT, FeatureMatrix
from farelake.llm.features import BUCKETS, FeatureView
from farelake.llm.identity import deduplicate_by_id
from farelake.llm.logistic import Calibration, fit_calibration
from farelake.llm.sampling import bounded_sample
from farelake.llm.tasks import Columns, records_to_columns, map_blocks, map_partitions
from farelake.runtime.scratch import materialize

MAX_LABELLED_ROWS = 8_000
# One in this many labelled texts is held out from training and used for calibration.
HOLDOUT_MODULUS = 4
SHARD_BYTES = 2 << 20
SHARD_ROWS = 1_000


@dataclass(frozen=True)
class Classifier:
    """A linear model with one weight per hash bucket of a view, followed by the intercept."""

    view: FeatureView
    weights: np.ndarray
    calibration: Calibration = Calibration()


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int = MAX_LABELLED_ROWS,
) -> DataFrame:
    """Materialize a deterministic sample of at most `max_rows` documents with their `label_cols`.

    Conflicting labels and labels other than 0 and 1 are treated as unknown. Adds a `held_out`
    flag that assigns identical texts to the same split.
    """
    valid_labels = {
        name: when(col(name).try_cast("double").isin(0, 1), col(name))
        for name in label_cols
    }
    consistent_labels = labels.groupBy("doc_id").agg(
        *(
            when(F.min(label) == F.max(label), F.min(label)).cast("int").alias(name)
            for name, label in valid_labels.items()
        )
    )
    usable_labels = consistent_labels.dropna(how="all", subset=list(label_cols)).join(
        docs, "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(
        materialize(usable_labels, "labels"), xxhash64("doc_id"), max_rows
    )
    is_holdout = pmod(xxhash64("text"), lit(HOLDOUT_MODULUS)) == 0
    sample = docs.join(broadcast(sampled_labels), "doc_id").withColumn(
        "held_out", is_holdout
    )
    return deduplicate_by_id(materialize(sample, "labelled"))


def train_classifiers(
    examples: DataFrame, views: Mapping[str, FeatureView]
) -> dict[str, Classifier]:
    """Train a classifier for each label column in `views` on the rows where it is not null.

    `examples` is a bounded, materialized DataFrame such as the output of `labelled_sample`. A
    classifier with no labelled rows predicts a probability of 0.5 for every document.
    """
    input_cols = [*input_columns(views.values()), *views]
    train_df = examples.where(~col("held_out"))
    num_bytes, num_rows = train_df.agg(F.sum(octet_length("text")), count("*")).first()
    num_shards = math.ceil(max((num_bytes or 1) / SHARD_BYTES, num_rows / SHARD_ROWS))
    sharded_df = train_df.repartitionById(
        num_shards, pmod(F.hash("doc_id"), lit(num_shards))
    )
    shard_models = map_partitions(
        sharded_df.sortWithinPartitions("doc_id").select(*input_cols),
        partial(_fit_shard, views),
        "label string, rows long, buckets array<int>, weights array<double>",
    )
    bucket_weights = shard_models.select(
        "label", "rows", inline(arrays_zip("buckets", "weights"))
    )
    weighted_sums = bucket_weights.groupBy("label", "buckets").agg(
        F.sum(col("rows") * col("weights")).alias("total"), F.sum("rows").alias("rows")
    )
    models = {
        name: Classifier(view, np.zeros(BUCKETS + 1, "f4"))
        for name, view in views.items()
    }
    # Collects at most one row per label and bucket. Every shard has a weight for the intercept.
    for name, group in weighted_sums.toArrow().to_pandas().groupby("label"):
        models[name].weights[group["buckets"]] = group["total"] / max(
            group["rows"].max(), 1
        )
    return _calibrate(models, examples.where("held_out").select(*input_cols))


def input_columns(views: Iterable[FeatureView]) -> list[str]:
    return list(dict.fromkeys(name for view in views for name in view.columns))


def log_odds(
    models: Mapping[str, Classifier], batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Return each model's calibrated log-odds for a batch. Features are computed once per view."""
    scores = {
        name: np.full(batch.num_rows, model.weights[INTERCEPT], np.float64)
        for name, model in models.items()
    }
    for view in dict.fromkeys(model.view for model in models.values()):
        for bag in view.bags(batch):
            for name, model in models.items():
                if model.view == view:
                    weights = model.weights[bag.buckets]
                    scores[name] += bag.value * row_sums(
                        weights, bag.bounds, np.float64
                    )
    return {
        name: models[name].calibration.log_odds(score) for name, score in scores.items()
    }


def _calibrate(
    models: Mapping[str, Classifier], holdout_df: DataFrame
) -> dict[str, Classifier]:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores = {
            f"{name}_score": values for name, values in log_odds(models, batch).items()
        }
        return scores | {name: batch[name] for name in models}

    schema = ", ".join(f"{name} int, {name}_score double" for name in models)
    scored = map_blocks(holdout_df, score_batch, schema).toArrow()
    calibrated = {}
    for name, model in models.items():
        labelled = scored.filter(scored[name].is_valid()).sort_by(f"{name}_score")
        labels = labelled[name].to_numpy()
        calibration = fit_calibration(
            labelled[f"{name}_score"].to_numpy(), labels, 1 - labels
        )
        calibrated[name] = replace(model, calibration=calibration)
    return calibrated


def _fit_shard(
    views: Mapping[str, FeatureView], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    if not (shard_batches := list(batches)):
        return
    shard = pa.concat_batches(shard_batches)
    for view in dict.fromkeys(views.values()):
        matrix = FeatureMatrix(view, shard)
        for name in (name for name in views if views[name] == view):
            has_label = shard[name].is_valid().to_numpy(zero_copy_only=False)
            weights = matrix.solve(
                shard[name].fill_null(0).to_numpy(), has_label, view.keywords
            )
            record = name, has_label.sum(), matrix.buckets.astype(np.int32), weights
            yield records_to_columns([record], ("label", "rows", "buckets", "weights"))
