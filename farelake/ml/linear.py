"""Linear models trained with MLlib and scored with joins and column expressions.

A fitted model is stored as weights only, so scoring needs no vectors and stays within codegen.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit

from farelake.operators.joins import join_null_safe
from farelake.operators.measures import trip_count
from farelake.runtime.frames import MAX_BROADCAST_ROWS, collect_bounded, create_small_df
from farelake.runtime.scratch import materialize


class CategoryWeights(NamedTuple):
    """Weights for the values of a categorical feature seen in training, including null.

    Unseen values fall back to `neutral`, the mean weight across training rows.
    """

    weights: Mapping[int | None, float]
    neutral: float


class Weights(NamedTuple):
    """Fitted model parameters. `coefficients` follows the order of `Features.numbers`."""

    intercept: float
    categories: Mapping[str, CategoryWeights]
    coefficients: Sequence[float]


@dataclass(frozen=True)
class Features:
    """Named feature expressions for a linear model. Categorical features must be integers."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)

    def fit(
        self, estimator: Estimator, df: DataFrame, label: Column, keep_apart: Column
    ) -> Weights | None:
        """Fit a linear estimator to `label` and return its weights, or None if `df` is empty.

        Rows are first grouped by the categorical features and `keep_apart`, and each group is
        averaged into one weighted example, so solver cost does not keep growing with trip count.
        """
        keys = [
            expr.cast("bigint").alias(name) for name, expr in self.categories.items()
        ]
        numeric_cols = {**self.numbers, "label": label}
        means = [avg(expr).alias(name) for name, expr in numeric_cols.items()]
        examples = df.groupBy(*keys, keep_apart.alias("apart")).agg(
            trip_count("weight"), *means
        )
        examples = materialize(examples, "examples")
        value_counts = self._count_values(examples)
        if not any(value_counts.values()):
            return None
        model = estimator.setWeightCol("weight").fit(
            self._with_vectors(examples, value_counts)
        )
        coefficients = iter(model.coefficients.toArray().tolist())
        categories = {}
        for name, counts in value_counts.items():
            weights = {value: next(coefficients) for value in counts}
            categories[name] = CategoryWeights(
                weights, fmean(weights.values(), counts.values())
            )
        return Weights(model.intercept, categories, list(coefficients))

    def with_score(self, weights: Weights, df: DataFrame, output_col: str) -> DataFrame:
        """Add the intercept plus the weighted sum of the features as `output_col`."""
        joined_df, score = df, lit(weights.intercept)
        for name, category in weights.categories.items():
            joined_df = _look_up(
                joined_df, self.categories[name], category.weights, f"_{name}_weight"
            )
            score += coalesce(f"_{name}_weight", lit(category.neutral))
        for feature, coefficient in zip(
            self.numbers.values(), weights.coefficients, strict=True
        ):
            score += feature * coefficient
        return joined_df.select(*df.columns, score.alias(output_col))

    def _count_values(self, examples: DataFrame) -> dict[str, dict[int | None, int]]:
        """Count training rows per category value. Too many values raise rather than truncate."""
        values_df = examples.unpivot("weight", list(self.categories), "name", "value")
        counts_df = values_df.groupBy("name", "value").agg(F.sum("weight"))
        value_counts: dict[str, dict[int | None, int]] = {
            name: {} for name in self.categories
        }
        for name, value, count in sorted(
            collect_bounded(counts_df, MAX_BROADCAST_ROWS), key=str
        ):
            value_counts[name][value] = count
        return value_counts

    def _with_vectors(
        self, examples: DataFrame, value_counts: Mapping[str, Mapping]
    ) -> DataFrame:
        # Declaring each feature's cardinality in metadata fixes the coefficient order and avoids a
        # scan. OneHotEncoder drops the last index, so an extra, unused one is declared.
        for name, values in value_counts.items():
            indices = {value: float(index) for index, value in enumerate(values)}
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(indices) + 1}}
            examples = _look_up(examples, col(name), indices, f"{name}_place")
            examples = examples.withMetadata(f"{name}_place", metadata)
        one_hot_cols = [f"{name}_one_hot" for name in value_counts]
        encoder = OneHotEncoder(
            inputCols=[f"{name}_place" for name in value_counts],
            outputCols=one_hot_cols,
        )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *self.numbers], outputCol="features"
        )
        return assembler.transform(encoder.fit(examples).transform(examples))


def _look_up(
    df: DataFrame, key: Column, mapping: Mapping[int | None, float], output_col: str
) -> DataFrame:
    lookup_df = create_small_df(
        df.sparkSession, mapping.items(), f"_key bigint, {output_col} double"
    )
    keyed_df = df.withColumn("_key", key.cast("bigint"))
    return join_null_safe(keyed_df, broadcast(lookup_df), ["_key"], "left").drop("_key")
