"""Shared feature and training utilities for the trip models.

Models are never fitted on individual trips, because the solver would rescan them on every iteration. A single
scan aggregates similar trips into weighted groups, whose count does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from meterlake.functions.columns import all_of, text_literal
from meterlake.storage.scratch import materialize

Category = tuple[str, ...]
"""The columns of a feature cross: each combination of values, including nulls, gets its own coefficient."""


@dataclass(frozen=True)
class PlausibilityLimits:
    """Thresholds above which a trip is treated as a meter error rather than a long ride.

    Such trips are excluded from training but are still scored.
    """

    max_miles: float = 100
    max_minutes: float = 180
    max_fare: float = 500

    def holds(self) -> Column:
        limits = {
            "trip_distance": self.max_miles,
            "trip_duration_min": self.max_minutes,
            "fare_amount": self.max_fare,
        }
        return all_of(col(name) <= limit for name, limit in limits.items())


@dataclass(frozen=True)
class LinearCoefficients:
    """The coefficients of a fitted linear model, which can be inspected and applied as a single column expression."""

    intercept: float
    slopes: Mapping[str, float]
    effects: Mapping[Category, Mapping[str, float]]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        categories: Sequence[Category],
        numeric_columns: Sequence[str],
        estimator: Estimator,
    ) -> LinearCoefficients:
        """Fit a linear MLlib `estimator` on `numeric_columns` and the one-hot encoded `categories`."""
        key_columns, index_columns, one_hot_columns = (
            ["_".join((*category, suffix)) for category in categories]
            for suffix in ("text", "index", "indicator")
        )
        training_df = training_df.withColumns(
            {
                name: expr(_category_key_sql(category))
                for name, category in zip(key_columns, categories)
            }
        )
        stages = [
            StringIndexer(
                inputCols=key_columns,
                outputCols=index_columns,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(
                inputCols=[*numeric_columns, *one_hot_columns], outputCol="features"
            ),
            estimator,
        ]
        indexer, *_, model = (
            Pipeline(stages=stages).fit(materialize(training_df)).stages
        )
        coefficients = iter(model.coefficients.toArray().tolist())
        slopes = dict(zip(numeric_columns, coefficients))
        effects = {
            category: dict(zip(labels, coefficients))
            for category, labels in zip(categories, indexer.labelsArray)
        }
        return cls(model.intercept, slopes, effects)

    def total(self) -> Column:
        """Return the linear predictor for each row. Categories not seen in training contribute zero."""
        terms = [col(name) * slope for name, slope in self.slopes.items()]
        for category, effects in self.effects.items():
            entries = ", ".join(
                f"{text_literal(label)}, {effect!r}D"
                for label, effect in effects.items()
            )
            terms.append(
                expr(
                    f"coalesce(try_element_at(map({entries}), {_category_key_sql(category)}), 0)"
                )
            )
        return sum(terms, lit(self.intercept))


def _category_key_sql(category: Category) -> str:
    return f"string(struct({', '.join(category)}))"
