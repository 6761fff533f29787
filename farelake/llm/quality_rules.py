"""Score document quality with two base rules and a calibrated n-gram classifier.

Each row is scored independently on its full text, so ids may be null or duplicated and no shuffle
is needed. A null or empty text has no words and fails the base rules.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from farelake.llm.classifier import (
    MAX_LABELLED_ROWS,
    Classifier,
    labelled_sample,
    log_odds,
    train_classifiers,
)
from farelake.llm.features import Keywords, Ngrams
from farelake.llm.logistic import sigmoid
from farelake.llm.tasks import Columns, iter_blocks, map_blocks, prepare_session
from farelake.llm.text_measures import compute_text_metrics

QUALITY_LABEL = "quality"
# Harmful content labels, which disqualify a document regardless of its quality.
HARM_LABELS = ("toxic",)
QUALITY_RESULT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for quality filtering and harmful content flags.

    A document is kept if it meets both minimums and does not exceed the maximum. It is flagged
    when a harm probability is at least `flag_probability`. That threshold is well above 0.5 so
    that a model trained on few or no labels does not flag documents by chance.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5
    flag_probability: float = 0.8


def get_harm_labels(labels_df: DataFrame) -> list[str]:
    """Return the `HARM_LABELS` that are columns of `labels_df`."""
    return [label for label in HARM_LABELS if label in labels_df.columns]


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    also: Sequence[str] = (),
    max_rows: int = MAX_LABELLED_ROWS,
) -> dict[str, Classifier]:
    """Train the `quality` classifier on a sample of at most `max_rows` labelled documents.

    Each harm label in `also`, such as toxicity, gets a classifier trained on unigrams and their
    stems. With no labelled data, only the base rules apply.
    """
    featurizers = {QUALITY_LABEL: Ngrams()} | dict.fromkeys(also, Keywords())
    examples = labelled_sample(
        docs_df.select("doc_id", "text"), labels_df, list(featurizers), max_rows
    )
    return train_classifiers(examples, featurizers)


def score_quality(
    docs_df: DataFrame,
    model: Mapping[str, Classifier],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each row's text metrics, `base_failed`, `kept` and a `<label>_probability` per label.

    `kept` reflects quality only. Each harm label has a separate `is_<label>` flag.
    """
    probability_fields = (f"{label}_probability double" for label in model)
    flag_fields = (f"is_{label} boolean" for label in model if label != QUALITY_LABEL)
    schema = ", ".join([QUALITY_RESULT_SCHEMA, *probability_fields, *flag_fields])
    return map_blocks(
        docs_df.select("doc_id", "text"),
        lambda block: {
            "doc_id": block["doc_id"],
            **_score_block(block, model, thresholds),
        },
        schema,
    )


def drop_rejected(
    docs_df: DataFrame,
    model: Mapping[str, Classifier],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Filter to rows that pass `score_quality` with no harm flags, preserving all columns."""

    def compute_keep_mask(block: pa.RecordBatch) -> np.ndarray:
        scores = _score_block(block, model, thresholds)
        unflagged_masks = (
            ~scores[f"is_{label}"] for label in model if label != QUALITY_LABEL
        )
        return np.all([scores["kept"], *unflagged_masks], axis=0)

    @arrow_udf("boolean")
    def is_kept(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([compute_keep_mask(block) for block in blocks]))

    prepare_session(docs_df.sparkSession)
    return docs_df.filter(is_kept("text"))


def _score_block(
    block: pa.RecordBatch, model: Mapping[str, Classifier], thresholds: Thresholds
) -> Columns:
    scores = compute_text_metrics(block["text"])
    scores |= {
        f"{label}_probability": sigmoid(logits)
        for label, logits in log_odds(model, block).items()
    }
    is_repetitive = (
        100 * scores["n_repeat_words"]
        > thresholds.max_repeat_percent * scores["n_words"]
    )
    base_failed = is_repetitive | (scores["n_words"] < thresholds.min_words)
    passes_classifier = (
        scores[f"{QUALITY_LABEL}_probability"] >= thresholds.min_probability
    )
    for label in model.keys() - {QUALITY_LABEL}:
        scores[f"is_{label}"] = (
            scores[f"{label}_probability"] >= thresholds.flag_probability
        )
    return scores | {
        "base_failed": base_failed,
        "kept": passes_classifier & ~base_failed,
    }
