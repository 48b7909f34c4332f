"""Score each property's risk of a repeated problem in the coming year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.vocabulary import RESIDENTIAL_LAND_USES
from civicmill.operators.columns import alias_columns
from civicmill.plans.properties import is_repeated
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.scratch import materialize_with_metrics

# Exponential decay of a request's weight per year of age. The decay keeps histories of
# different lengths comparable.
YEARLY_DECAY = 0.8

# Enough to keep the coefficients finite when a small training set is perfectly separable.
REGULARISATION = 1e-3


def score_year(
    requests: DataFrame,
    lots: DataFrame,
    year: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the ``risk`` score and ``repeated`` label for each property with ``earlier_requests`` before ``year``.

    A logistic regression is trained to predict ``year - 1`` from earlier history, then applied to
    ``year``. No data from the scored year leaks into the model. If the training labels contain
    only one class, training is skipped and every property gets the Laplace-smoothed base rate.
    """
    is_training = F.col("outcome_year") == year - 1
    examples, train_counts = materialize_with_metrics(
        _build_examples(requests, lots, [year - 1, year], thresholds),
        "examples",
        properties=F.count_if(is_training),
        repeated=F.count_if(is_training & F.col("repeated")),
    )
    if 0 < train_counts["repeated"] < train_counts["properties"]:
        risk = _fit_risk_expression(examples.filter(is_training))
    else:
        risk = F.lit((train_counts["repeated"] + 1) / (train_counts["properties"] + 2))
    return examples.filter(~is_training).select(
        "bbl", "earlier_requests", "repeated", risk.alias("risk")
    )


def _fit_risk_expression(examples: DataFrame) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression over ``features``."""
    train_df = examples.select(
        *alias_columns(
            features=array_to_vector("features"), label=F.col("repeated").cast("double")
        )
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(train_df)
    terms = (
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(
    requests: DataFrame,
    lots: DataFrame,
    outcome_years: list[int],
    thresholds: Thresholds,
) -> DataFrame:
    """Build one row per property and outcome year, with features from the preceding years."""
    yearly_counts = requests.groupBy("bbl", "complaint_type", "request_year").agg(
        *alias_columns(
            requests=F.count("*"),
            request_count=F.count("complaint_type"),
            active_months=F.bit_count(F.bit_or(F.expr("shiftleft(1, request_month)"))),
        )
    )
    lag_years = F.col("outcome_year") - F.col("request_year")
    decay_weight = F.when(
        lag_years > 0, F.pow(F.lit(YEARLY_DECAY), lag_years - 1)
    ).otherwise(0.0)
    history_aggs = {
        "faded_requests": F.sum(F.col("requests") * decay_weight),
        "faded_second_reports": F.sum(
            F.greatest(F.col("request_count") - 1, F.lit(0)) * decay_weight
        ),
        "faded_repeats": F.sum(is_repeated(thresholds).cast("int") * decay_weight),
        "last_year_requests": F.sum(F.when(lag_years == 1, F.col("requests"))),
    }
    outcome_aggs = {
        "earlier_requests": F.sum(F.when(lag_years > 0, F.col("requests"))),
        "repeated": F.bool_or((lag_years == 0) & is_repeated(thresholds)),
    }
    is_residential = F.when(
        F.col("land_use").isin(*RESIDENTIAL_LAND_USES), 1.0
    ).otherwise(0.0)
    features = F.array(
        *map(_log_scale, [*history_aggs, "residential_units"]), is_residential
    )
    return (
        yearly_counts.withColumn("outcome_year", F.explode(F.lit(outcome_years)))
        .groupBy("bbl", "outcome_year")
        .agg(*alias_columns(**history_aggs, **outcome_aggs))
        .filter(F.isnotnull("earlier_requests"))
        .join(lots, "bbl")
        .select("bbl", "outcome_year", *outcome_aggs, features.alias("features"))
    )


def _log_scale(column: str) -> Column:
    """Apply ``log1p``, since counts span orders of magnitude. Null and negative values are treated as zero."""
    return F.log1p(F.greatest(column, F.lit(0)))
