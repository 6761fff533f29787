"""Hashed feature matrix and logistic regression for one shard of training rows."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from farelake.llm.features import BUCKET_BITS, BUCKETS, FeatureView
from farelake.llm.logistic import log_loss, minimize, sigmoid
from farelake.llm.tasks import iter_blocks

PENALTY = 0.1
# Features are divided by sqrt(mean + RARE_FEATURE_MEAN), so that rare ones do not dominate.
RARE_FEATURE_MEAN = 1e-3
# Additive smoothing, applied equally to all classes when comparing their feature frequencies.
PSEUDO_COUNT = 5
INTERCEPT = BUCKETS


class _SparseBlock(NamedTuple):
    """A subset of the entries in the slice `rows`, with per-row entry counts in `lengths`."""

    rows: slice
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class FeatureMatrix:
    """A sparse matrix over the `buckets` in use and an intercept.

    Stored as a sum of small blocks, so that no temporary array is as large as the full matrix.
    """

    def __init__(self, view: FeatureView, rows: pa.RecordBatch) -> None:
        self._size = n_rows = rows.num_rows
        ones = np.ones(n_rows, np.float32)
        intercept_columns = np.full(n_rows, INTERCEPT, np.int32)
        self._parts = [
            _SparseBlock(slice(0, n_rows), ones.astype(int), intercept_columns, ones),
            *_parts(view, rows),
        ]
        sums = sum(
            np.bincount(part.columns, part.values, BUCKETS + 1) for part in self._parts
        )
        self.buckets = np.flatnonzero(sums)
        self._scales = 1 / np.sqrt(sums[self.buckets] / n_rows + RARE_FEATURE_MEAN)
        bucket_to_column = np.cumsum(sums > 0) - 1
        for part in self._parts:
            part.columns[:] = bucket_to_column[part.columns]

    def solve(
        self, labels: np.ndarray, is_labelled: np.ndarray, keywords: bool
    ) -> np.ndarray:
        """Fit L2-regularised logistic regression on labelled rows and return the bucket weights."""
        scales = self._scales
        if keywords:
            scales = scales * self._emphasis(
                is_labelled * labels, is_labelled * (1 - labels)
            )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            scores = self._times(scales * weights)
            gradient = scales * self._column_sums(
                is_labelled * (sigmoid(scores) - labels)
            )
            loss = is_labelled @ log_loss(scores, labels)
            return (
                loss + PENALTY * (weights @ weights) / 2,
                gradient + PENALTY * weights,
            )

        return scales * minimize(objective, np.zeros(len(scales)), tolerance=1e-3)

    def _times(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(self._size)
        for rows, lengths, columns, values in self._parts:
            scores[rows] += row_sums(
                weights.take(columns) * values, lengths_to_offsets(lengths), float
            )
        return scores

    def _column_sums(
        self, row_weights: np.ndarray, by_value: bool = True
    ) -> np.ndarray:
        sums = np.zeros(len(self.buckets))
        for rows, lengths, columns, values in self._parts:
            weights = np.repeat(row_weights[rows], lengths)
            sums += np.bincount(
                columns, weights * values if by_value else weights, len(sums)
            )
        return sums

    def _emphasis(self, *class_masks: np.ndarray) -> np.ndarray:
        """Return squared log-count ratios, which weaken regularisation of class-specific features.

        This lets a few rare words dominate (S. Wang and C. Manning, "Baselines and Bigrams", 2012).
        """
        frequencies = [
            self._column_sums(mask, by_value=False) / max(mask.sum(), 1)
            + PSEUDO_COUNT / len(mask)
            for mask in class_masks
        ]
        return np.where(
            self.buckets == INTERCEPT, 1, np.log(frequencies[0] / frequencies[1]) ** 2
        )


def _parts(view: FeatureView, rows: pa.RecordBatch) -> Iterable[_SparseBlock]:
    """Yield a sparse block per feature bag of each row block, with buckets as column indices."""
    row_slice = slice(0, 0)
    for block in iter_blocks([rows]):
        row_slice = slice(row_slice.stop, row_slice.stop + block.num_rows)
        for bag in view.bags(block):
            flat_indices, counts = np.unique_counts(
                offsets_to_row_indices(bag.bounds) << BUCKET_BITS | bag.buckets
            )
            row_indices = flat_indices >> BUCKET_BITS
            yield _SparseBlock(
                row_slice,
                np.bincount(row_indices, minlength=block.num_rows),
                (flat_indices % BUCKETS).astype(np.int32),
                (counts * bag.value[row_indices]).astype(np.float32),
            )
