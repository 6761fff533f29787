"""Document quality scoring with two co-trained classifiers.

The content classifier uses text n-grams. The metadata classifier uses only the document's origin
and page layout. In each round both score all unlabelled documents, and the most confident
predictions of each become pseudo-labels for the other. The final score sums their calibrated
log-odds, treating the two views as conditionally independent.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    struct,
    xxhash64,
)

from farelake.llm.arrays import mix64
from farelake.llm.classifier import (
    MAX_LABELLED_ROWS,
    Classifier,
    labelled_sample,
    log_odds,
    train_classifiers,
)
from farelake.llm.features import FeatureBag, Ngrams, hashes_to_buckets
from farelake.llm.identity import deduplicate_by_id
from farelake.llm.tasks import map_blocks
from farelake.llm.text import TextBlock, byte_class
from farelake.llm.text_measures import compute_text_metrics
from farelake.runtime.frames import union_all
from farelake.runtime.scratch import materialize

CAPITAL = byte_class(rb"[A-Z]")
BANDS_PER_DOUBLING = 2
SHARE_BANDS = 8


@dataclass(frozen=True)
class PageMetadata:
    """Feature view of the hashed `categories` column and binned text layout metrics."""

    columns = ("text", "categories")
    keywords = False

    def bags(self, rows: pa.RecordBatch) -> Iterator[FeatureBag]:
        metrics = compute_text_metrics(rows["text"])
        n_words, n_chars, n_lines = (
            np.maximum(metrics[name], 1)
            for name in ("n_words", "word_chars", "n_lines")
        )
        sizes = [n_words, n_lines, n_words / n_lines, n_chars / n_words]
        ratios = [
            metrics["n_symbols"] / n_chars,
            TextBlock(rows["text"]).count(CAPITAL) / n_chars,
            metrics["n_dup_lines"] / n_lines,
            metrics["n_repeat_words"] / n_words,
        ]
        bins = [BANDS_PER_DOUBLING * np.log2(1 + size) for size in sizes]
        bins += [SHARE_BANDS * np.sqrt(ratio) for ratio in ratios]
        categories = rows["categories"].flatten().to_numpy().reshape(rows.num_rows, -1)
        values = np.hstack([np.column_stack(bins).astype(np.int64), categories])
        n_features = values.shape[1]
        buckets = hashes_to_buckets(
            mix64(mix64(values) + np.arange(n_features, dtype=np.uint64))
        ).ravel()
        yield FeatureBag(
            buckets,
            n_features * np.arange(rows.num_rows + 1),
            np.full(rows.num_rows, 1 / n_features),
        )


VIEWS = {"content": Ngrams(character_orders=(3,)), "metadata": PageMetadata()}
PEER_VIEW = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits on the ground-truth labels and pseudo-labels used in co-training.

    Training uses at most `max_labelled_rows` ground-truth labels. In each of the `rounds`, each
    view adds up to `labels_per_round` pseudo-labels in the same class proportions, all with a
    probability of at least `confidence`. Each is for a distinct text that is not yet in the
    training set. Ties are broken by a hash of the id.
    """

    rounds: int = 2
    labels_per_round: int = 500
    confidence: float = 0.9
    max_labelled_rows: int = MAX_LABELLED_ROWS


@dataclass(frozen=True)
class CoTrainedModel:
    """Both classifiers and the number of pseudo-labels each received per round."""

    classifiers: Mapping[str, Classifier]
    metadata_columns: Sequence[str]
    prior_log_odds: float
    received: Sequence[Mapping[str, int]]


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    schedule: CoTrainingConfig = CoTrainingConfig(),
) -> CoTrainedModel:
    """Co-train `quality` classifiers on `labels` and the unlabelled documents.

    A null in a metadata column is treated as its own category. Documents on which the views
    confidently disagree are not pseudo-labelled. Training stops early if a round adds no labels.
    """
    corpus = deduplicate_by_id(_prepare_inputs(docs, metadata_columns))
    labelled = labelled_sample(corpus, labels, ["quality"], schedule.max_labelled_rows)
    n_positive, n_labelled = labelled.agg(
        count_if(col("quality") == 1), count("quality")
    ).first()
    positive_rate = (n_positive + 1) / (n_labelled + 2)
    examples = labelled.withColumns(dict.fromkeys(VIEWS, col("quality"))).drop(
        "quality"
    )
    labelled_ids = labels.filter(col("quality").isNotNull()).select("doc_id")
    classifiers = train_classifiers(examples, VIEWS)
    pseudo_label_counts = []
    digest = xxhash64(coalesce("text", lit(""))).alias("digest")
    for _ in range(schedule.rounds):
        unlabelled = (
            _log_odds(corpus.select("*", digest), classifiers, ("doc_id", "digest"))
            .join(labelled_ids, "doc_id", "left_anti")
            .join(broadcast(examples.select(digest)), "digest", "left_anti")
        )
        pseudo_labels = _select_pseudo_labels(
            materialize(unlabelled, "opinions"), positive_rate, schedule
        )
        new_examples = corpus.join(broadcast(pseudo_labels), "doc_id").withColumn(
            "held_out", lit(False)
        )
        new_examples = materialize(new_examples, "pseudo-labels")
        pseudo_label_counts.append(
            new_examples.agg(*(count(name).alias(name) for name in VIEWS))
            .first()
            .asDict()
        )
        if not any(pseudo_label_counts[-1].values()):
            break
        examples = examples.unionByName(new_examples)
        classifiers = train_classifiers(examples, VIEWS)
    return CoTrainedModel(
        classifiers, metadata_columns, _logit(positive_rate), pseudo_label_counts
    )


def score_documents(
    docs: DataFrame, model: CoTrainedModel, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `kept`, `quality_probability` and the per-view probabilities for each row.

    Rows are scored independently, regardless of id. Null text is treated as empty. A model trained
    without labels predicts 0.5 for every row.
    """
    combined = _probability(col("content") + col("metadata") - model.prior_log_odds)
    return _log_odds(
        _prepare_inputs(docs, model.metadata_columns), model.classifiers
    ).select(
        "doc_id",
        (combined >= min_probability).alias("kept"),
        combined.alias("quality_probability"),
        *(_probability(col(name)).alias(f"{name}_probability") for name in VIEWS),
    )


def _prepare_inputs(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    categories = array(*map(xxhash64, metadata_columns)).cast("array<long>")
    return docs.select("doc_id", "text", categories.alias("categories"))


def _log_odds(
    corpus: DataFrame,
    classifiers: Mapping[str, Classifier],
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    return map_blocks(
        corpus,
        lambda block: {key: block[key] for key in keys} | log_odds(classifiers, block),
        "".join(f"{key} long, " for key in keys) + "content double, metadata double",
    )


def _select_pseudo_labels(
    predictions: DataFrame, positive_rate: float, schedule: CoTrainingConfig
) -> DataFrame:
    """Select each view's most confident predictions on distinct texts as labels for its peer."""
    threshold = _logit(schedule.confidence)
    pseudo_labels = []
    for teacher, student in PEER_VIEW.items():
        for label, sign, class_prior in (
            (1, 1, positive_rate),
            (0, -1, 1 - positive_rate),
        ):
            margin = sign * col(teacher)
            candidates = predictions.filter(
                (margin >= threshold) & (sign * col(student) > -threshold)
            )
            rank = struct(-margin, xxhash64("doc_id"), "doc_id")
            ranked = (
                candidates.groupBy("digest")
                .agg(F.min(rank).alias("rank"))
                .orderBy("rank")
            )
            selected = ranked.limit(math.ceil(class_prior * schedule.labels_per_round))
            null_label = lit(None).cast("int").alias(teacher)
            pseudo_labels.append(
                selected.select("rank.doc_id", null_label, lit(label).alias(student))
            )
    return (
        union_all(pseudo_labels)
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in VIEWS))
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _probability(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
