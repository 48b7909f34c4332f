"""Predict how long a new request will take to resolve."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.times import utc_date
from civicmill.operators.columns import alias_columns
from civicmill.operators.joins import Lookup
from civicmill.sources.scratch import (
    store,
    materialize_with_metrics,
    materialize_result,
)

# Features available when a request is created, most predictive first. Each prior weight is a
# pseudo-count of zero-effect requests that shrinks the estimates for rare categories towards zero.
PRIOR_WEIGHTS = {
    "complaint_type": 0.5,
    "agency": 50.0,
    "borough": 20.0,
    "weekday": 50.0,
}


@dataclass(frozen=True)
class ResolutionModel:
    """An additive model of ``ln(1 + hours)``: a global mean plus one effect per feature.

    Effects are stored as lookup tables, so features can have any cardinality. A null or unseen value
    has no effect. Without training rows the mean is None and every prediction is null.
    """

    mean: float | None
    effects: tuple[Lookup, ...]

    @classmethod
    def fit(cls, requests: DataFrame) -> ResolutionModel:
        """Fit the model on requests with non-null ``resolution_hours``.

        Requests are aggregated to one row per feature combination. Each feature's effect is then the
        smoothed mean residual after applying the preceding features.
        """
        combinations = (
            _with_features(requests.filter(F.isnotnull("resolution_hours")))
            .groupBy(*PRIOR_WEIGHTS)
            .agg(
                *alias_columns(
                    requests=F.count("*"), total=F.sum(F.log1p("resolution_hours"))
                )
            )
        )
        df, metrics = materialize_with_metrics(
            combinations, "durations", mean=F.sum("total") / F.sum("requests")
        )
        df = df.withColumn("_estimate", F.lit(metrics["mean"]).cast("double"))
        residual_sum = F.sum(F.col("total") - F.col("requests") * F.col("_estimate"))
        effects = []
        for feature, prior_weight in PRIOR_WEIGHTS.items():
            effect = (residual_sum / (F.sum("requests") + prior_weight)).alias(
                "_effect"
            )
            effects.append(Lookup.of(df.groupBy(feature).agg(effect), feature))
            df = _add_effect(df, effects[-1], spread_by="total")
        return cls(metrics["mean"], tuple(effects))

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add a ``predicted_hours`` column to the requests."""
        df = _with_features(requests).withColumn(
            "_estimate", F.lit(self.mean).cast("double")
        )
        for effect in self.effects:
            df = _add_effect(df, effect, spread_by="created_at")
        hours = F.when(F.col("_estimate") < 0, 0.0).otherwise(F.expm1("_estimate"))
        return df.select(*requests.columns, hours.alias("predicted_hours"))


def train_and_predict(requests: DataFrame, cutoff_year: int) -> DataFrame:
    """Train on requests created before ``cutoff_year`` and predict all from that year on, resolved or not."""
    columns = [
        "request_id",
        "request_year",
        "created_at",
        "complaint_type",
        "agency",
        "borough",
        "resolution_hours",
    ]

    def predict() -> DataFrame:
        df = store(requests.select(*columns), "requests")
        model = ResolutionModel.fit(df.filter(F.col("request_year") < cutoff_year))
        holdout_df = df.filter(F.col("request_year") >= cutoff_year)
        return model.predict(holdout_df).select(
            "request_id", "resolution_hours", "predicted_hours"
        )

    return materialize_result(requests.sparkSession, predict, "predictions")


def _with_features(requests: DataFrame) -> DataFrame:
    return requests.withColumn("weekday", F.weekday(utc_date("created_at")))


def _add_effect(df: DataFrame, effect: Lookup, spread_by: str) -> DataFrame:
    estimate = F.col("_estimate") + F.coalesce("_effect", F.lit(0.0))
    return (
        effect.join(df, spread_by=spread_by)
        .withColumn("_estimate", estimate)
        .drop("_effect")
    )
