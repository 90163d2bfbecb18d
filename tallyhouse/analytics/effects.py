"""Regression on high-cardinality categorical attributes, such as products and customers.

Attributes are target encoded: each level's effect is its mean label minus the global mean, shrunk towards zero
according to the attribute's variance components. A ridge regression then fits the attribute weights.
The effects are stored in tables, so only a few weights are held on the driver.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.skew import look_up
from tallyhouse.storage.files import Journal

# One fold is held out to fit the weights, using effects estimated from the remaining folds.
TUNING_FOLDS = 5

# Regularization strength, in tuning rows, towards prior weights that use only the strongest attribute.
_RIDGE_PENALTY = 0.5

_LEVELS_SCHEMA = (
    "level string, rows double, total double, tuning_rows double, tuning_total double"
)


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model stored in `folder`. `explained` holds the fraction of label variance explained by each attribute.

    Input rows have one string column per attribute. `hint` optionally names a nullable column that estimates the
    label directly, and whose weight is learned. A hint is ignored if it is outside the training label range or its
    magnitude exceeds `usual_limit`, an upper bound on all labels with a sample weight of at least 0.5.
    """

    folder: str
    hint: str | None
    explained: dict[str, float]
    prior_rows: dict[str, float]
    mean: float | None = None
    lowest: float | None = None
    highest: float | None = None
    usual_limit: float | None = None
    intercept: float | None = None
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        attributes: Sequence[str],
        id_col: str,
        folder: str,
        hint: str | None = None,
    ) -> "EffectsModel":
        """Fit on the `label` column and save the model to a new directory. With no training rows, it predicts null.

        An optional `weight` column provides sample weights.
        """
        if "weight" not in train_df.columns:
            train_df = train_df.withColumn("weight", lit(1.0))
        train_df = train_df.withColumn(
            "tuning", pmod(xxhash64(id_col), lit(TUNING_FOLDS)) == 0
        )
        attribute_stats = _write_level_stats(
            train_df, attributes, posixpath.join(folder, "levels")
        )
        variances = {row.attribute: _analyse_variance(row) for row in attribute_stats}
        explained = {name: variance.explained for name, variance in variances.items()}
        prior_rows = {
            name: variance.prior_rows
            for name, variance in variances.items()
            if variance.explained
        }
        model = cls(folder, hint, explained, prior_rows)
        if attribute_stats:
            label_stats = attribute_stats[0]
            mean = label_stats.total / label_stats.rows
            weights = (
                {f"{max(prior_rows, key=explained.get)}_effect": 1.0}
                if prior_rows
                else {}
            )
            bounds = {
                "lowest": label_stats.lowest,
                "highest": label_stats.highest,
                "usual_limit": label_stats.usual_limit,
            }
            model = replace(model, mean=mean, intercept=mean, weights=weights, **bounds)
            model = model._tuned(train_df.filter("tuning"))
        Journal(train_df.sparkSession, folder).append(asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EffectsModel":
        return cls(**{**Journal(spark, folder).read(1), "folder": folder})

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, clipped to the training label range. Unseen levels have zero effect."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        estimate = reduce(add, terms, lit(self.intercept).cast("double"))
        prediction = greatest(lit(self.lowest), least(lit(self.highest), estimate))
        return self._with_features(df, "rows", "total")[0].select(
            *df.columns, prediction.alias("prediction")
        )

    def levels(self, spark: SparkSession, attribute: str) -> DataFrame:
        """Read the weighted training row count (`rows`) and label sum (`total`) for each level of an attribute."""
        path = posixpath.join(self.folder, "levels", f"attribute={attribute}")
        return (
            spark.read.schema(_LEVELS_SCHEMA)
            .parquet(path)
            .withColumnRenamed("level", attribute)
        )

    def _tuned(self, tuning_df: DataFrame) -> "EffectsModel":
        features_df, features = self._with_features(
            tuning_df, "(rows - tuning_rows)", "(total - tuning_total)"
        )
        prior_weights = [
            self.intercept,
            *(self.weights.get(feature, 0.0) for feature in features),
        ]
        intercept, *weights = _fit_ridge_regression(
            features_df, features, np.array(prior_weights)
        )
        return replace(
            self, intercept=intercept, weights=dict(zip(features, weights, strict=True))
        )

    def _with_features(
        self, df: DataFrame, count_expr: str, total_expr: str
    ) -> tuple[DataFrame, list[str]]:
        features: dict[str, Column] = {}
        for attribute, prior in self.prior_rows.items():
            effect = expr(
                f"try_divide({total_expr} - {count_expr} * {self.mean!r}D, {count_expr} + {prior!r}D)"
            )
            effects_df = self.levels(df.sparkSession, attribute).select(
                attribute, effect.alias(f"{attribute}_effect")
            )
            df = look_up(df, effects_df, attribute, "left")
            features[f"{attribute}_effect"] = zeroifnull(f"{attribute}_effect")
        if self.hint:
            hint = col(self.hint)
            is_in_range = hint.between(lit(self.lowest), lit(self.highest)) & (
                F.abs(hint) <= lit(self.usual_limit)
            )
            hint = when(is_in_range, hint)
            has_hint = hint.isNotNull().cast("double")
            features |= {
                f"hinted_{name}": has_hint * effect for name, effect in features.items()
            }
            features |= {"hinted": has_hint, "hinted_value": zeroifnull(hint)}
        return df.withColumns(features), list(features)


def _write_level_stats(
    train_df: DataFrame, attributes: Sequence[str], path: str
) -> list[Row]:
    """Write per-level statistics in a single pass over the training data and return per-attribute aggregates."""
    label, weight = col("label"), col("weight")
    tuning_weight = when(col("tuning"), weight).otherwise(0.0)
    level_stats_df = (
        train_df.unpivot(
            ["label", "weight", "tuning"], list(attributes), "attribute", "level"
        )
        .groupBy("attribute", "level")
        .agg(
            F.sum(weight).alias("rows"),
            F.sum(weight * label).alias("total"),
            F.sum(tuning_weight).alias("tuning_rows"),
            F.sum(tuning_weight * label).alias("tuning_total"),
            F.sum(weight * label * label).alias("squares"),
            F.max(2 * weight * F.abs(label)).alias("usual_limit"),
            F.min(label).alias("lowest"),
            F.max(label).alias("highest"),
        )
    )
    level_stats_df.write.partitionBy("attribute").parquet(path)
    attribute_stats_df = (
        train_df.sparkSession.read.schema(level_stats_df.schema)
        .parquet(path)
        .groupBy("attribute")
        .agg(
            count("*").alias("levels"),
            *(F.sum(name).alias(name) for name in ("rows", "total", "squares")),
            F.sum(F.pow("total", 2) / col("rows")).alias("level_squares"),
            F.sum(F.pow("rows", 2)).alias("size_squares"),
            F.min("lowest").alias("lowest"),
            *(F.max(name).alias(name) for name in ("highest", "usual_limit")),
        )
    )
    return sorted(attribute_stats_df.collect())


class _VarianceEstimate(NamedTuple):
    """An attribute's explained variance ratio, and the pseudo-count given to the global mean for shrinkage."""

    explained: float = 0.0
    prior_rows: float = float("inf")


def _analyse_variance(stats: Row) -> _VarianceEstimate:
    """Run a one-way ANOVA, correcting for the variance that the levels would explain by chance."""
    if not 1 < stats.levels < stats.rows:
        return _VarianceEstimate()
    ss_within = max(stats.squares - stats.level_squares, 0.0)
    ss_between = stats.level_squares - stats.total**2 / stats.rows
    residual_variance = ss_within / (stats.rows - stats.levels)
    adjusted_ss_between = ss_between - residual_variance * (stats.levels - 1)
    if adjusted_ss_between <= 0:
        return _VarianceEstimate()
    effect_variance = adjusted_ss_between / (
        stats.rows - stats.size_squares / stats.rows
    )
    return _VarianceEstimate(
        explained=adjusted_ss_between / (ss_within + ss_between),
        prior_rows=residual_variance / effect_variance,
    )


def _fit_ridge_regression(
    df: DataFrame, features: Sequence[str], prior_weights: np.ndarray
) -> list[float]:
    """Fit the intercept and feature weights for `label`, regularized towards `prior_weights`.

    A single aggregation builds the normal equations. Empty input returns the prior, whose influence fades as the
    row count grows.
    """
    terms = ["1D", *features]
    moment_exprs = (
        (f"zeroifnull(sum(weight * {left} * {right}))" for right in (*terms, "label"))
        for left in terms
    )
    moments = np.array(
        df.selectExpr(
            *(f"array({', '.join(equation)})" for equation in moment_exprs)
        ).first()
    )
    xtx, xty = moments[:, :-1], moments[:, -1]
    mean_squares = xtx.diagonal() / max(xtx[0, 0], 1)
    penalty = np.diag(_RIDGE_PENALTY * np.where(mean_squares > 0, mean_squares, 1))
    return (
        prior_weights + np.linalg.solve(xtx + penalty, xty - xtx @ prior_weights)
    ).tolist()
