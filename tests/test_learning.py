"""Tests that evaluate the models against simple baselines on holdout data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicmill.learning import demand_forecast, repeat_risk, resolution_time, segments
from civicmill.queries import analyses
from civicmill.queries.shared import load_usable_lots, load_usable_requests
from civicmill.settings import HOLDOUT_YEAR
from tests.building import (
    LOT_A,
    LOT_B,
    cleaned_lots,
    cleaned_requests,
    make_dataframe,
    lot,
    numbered,
    request,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def requests(spark, data_dir) -> pd.DataFrame:
    columns = [
        "request_id",
        "request_year",
        "request_month",
        "complaint_type",
        "agency",
        "bbl",
        "resolution_hours",
    ]
    return load_usable_requests(spark, data_dir).select(*columns).toArrow().to_pandas()


def test_resolution_model_beats_complaint_type_mean_baseline(spark, data_dir, requests):
    predictions = (
        analyses.predict_resolution_hours(spark, data_dir)
        .drop("resolution_hours")
        .toArrow()
        .to_pandas()
    )
    requests = requests.assign(actual=np.log1p(requests.resolution_hours))
    training = requests[requests.request_year < HOLDOUT_YEAR]
    holdout = requests.merge(predictions)
    assert (
        len(holdout)
        == len(predictions)
        == (requests.request_year >= HOLDOUT_YEAR).sum()
    )
    assert (holdout.predicted_hours >= 0).all()

    type_means = training.groupby("complaint_type").actual.mean()
    baseline = holdout.complaint_type.map(type_means).fillna(training.actual.mean())
    model_mae = (np.log1p(holdout.predicted_hours) - holdout.actual).abs().mean()
    assert model_mae < (baseline - holdout.actual).abs().mean()


def test_repeat_risk_is_calibrated_with_auc_comparable_to_volume_baseline(
    spark, data_dir, requests
):
    scores = (
        analyses.predict_repeat_properties(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("bbl")
    )
    months = (
        requests[requests.request_year == HOLDOUT_YEAR]
        .groupby(["bbl", "complaint_type"])
        .request_month
    )
    expected_labels = (
        ((months.size() >= 3) & (months.nunique() >= 2)).groupby("bbl").any()
    )
    prior_counts = requests[requests.request_year < HOLDOUT_YEAR].bbl.value_counts()
    assert (
        scores.repeated == expected_labels.reindex(scores.index, fill_value=False)
    ).all()
    assert (scores.earlier_requests == prior_counts[scores.index]).all()

    def compute_roc_auc(score: pd.Series) -> float:
        differences = np.subtract.outer(
            score[scores.repeated].to_numpy(), score[~scores.repeated].to_numpy()
        )
        return (np.sign(differences).mean() + 1) / 2

    assert (
        compute_roc_auc(scores.risk) > compute_roc_auc(scores.earlier_requests) - 0.05
    )
    assert 0.5 < scores.risk.mean() / scores.repeated.mean() < 2


def test_segments_have_lower_inertia_than_top_agency_baseline(
    spark, data_dir, requests
):
    properties = (
        analyses.cluster_property_needs(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("bbl")
    )
    agency_shares = pd.crosstab(requests.bbl, requests.agency, normalize="index").loc[
        properties.index
    ]
    assert (properties.top_agency == agency_shares.idxmax(axis="columns")).all()

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((agency_shares - agency_shares.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    is_common = properties.top_agency.isin(
        properties.top_agency.value_counts().index[:5]
    )
    assert compute_inertia(properties.segment) < compute_inertia(
        properties.top_agency.where(is_common, "others")
    )
    centroids = agency_shares.groupby(properties.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((agency_shares - centroid) ** 2).sum(axis="columns")
            for segment, centroid in centroids.iterrows()
        }
    )
    assert (distances.idxmin(axis="columns") == properties.segment).mean() > 0.95


def test_holdout_data_does_not_leak_into_models(spark, odd_data):
    full_df = load_usable_requests(spark, odd_data)
    lots = load_usable_lots(spark, odd_data)
    is_training = F.col("request_year") < HOLDOUT_YEAR
    masked_df = full_df.withColumn(
        "resolution_hours", F.when(is_training, F.col("resolution_hours"))
    )

    def predict_hours(df) -> dict:
        return dict(
            collect_sorted_tuples(
                resolution_time.train_and_predict(df, HOLDOUT_YEAR),
                "request_id",
                "predicted_hours",
            )
        )

    def predict_risk(df) -> dict:
        return dict(
            collect_sorted_tuples(
                repeat_risk.score_year(df, lots, HOLDOUT_YEAR), "bbl", "risk"
            )
        )

    def forecast_demand(df) -> list:
        return collect_sorted_tuples(
            demand_forecast.forecast_year(df, HOLDOUT_YEAR).drop("actual_requests")
        )

    assert forecast_demand(full_df) == forecast_demand(full_df.where(is_training))
    assert predict_hours(full_df) == pytest.approx(predict_hours(masked_df))
    assert predict_risk(full_df) == pytest.approx(
        predict_risk(full_df.where(is_training)), abs=1e-3
    )


def test_models_handle_single_row_input(spark):
    lots = cleaned_lots(spark, [lot(LOT_A)])
    single_row_df = cleaned_requests(
        spark, [request(1, datetime(2024, 1, 1), problem=None)]
    )
    assert collect_sorted_tuples(
        resolution_time.train_and_predict(single_row_df, 2024)
    ) == [("1", 1.0, None)]
    assert collect_sorted_tuples(repeat_risk.score_year(single_row_df, lots, 2025)) == [
        (LOT_A, 1, False, 0.5)
    ]
    assert segments.segment_by_agency_mix(single_row_df, lots).isEmpty()
    assert demand_forecast.forecast_year(single_row_df, 2025).isEmpty()


def test_identical_agency_mixes_share_a_segment(spark):
    raw = [
        request(0, bbl=bbl, agency=agency)
        for bbl, count in {LOT_A: 3, LOT_B: 9}.items()
        for agency in "BA" * count
    ]
    lots = cleaned_lots(spark, [lot(LOT_A), lot(LOT_B)])
    segments_df = segments.segment_by_agency_mix(
        cleaned_requests(spark, numbered(raw)), lots
    )
    assert collect_sorted_tuples(segments_df) == [
        (LOT_A, 6, "A", 0),
        (LOT_B, 18, "A", 0),
    ]


def test_segmentation_uses_all_agencies_at_high_cardinality(spark, either_join):
    multi_agency_rows = [
        (f"broad{lot}", f"A{agency}")
        for lot in range(20)
        for agency in range(63)
        for _ in range(20)
    ]
    single_agency_rows = [
        (f"narrow{group}-{lot}", f"Z{group}")
        for group in range(5)
        for lot in range(50)
        for _ in range(5)
    ]
    requests = make_dataframe(
        spark, "bbl string, agency string", multi_agency_rows + single_agency_rows
    )
    segments_df = segments.segment_by_agency_mix(
        requests, requests.select("bbl").distinct()
    )
    expected = [("A0", 5, 20), *((f"Z{group}", group, 50) for group in range(5))]
    assert (
        collect_sorted_tuples(segments_df.groupBy("top_agency", "segment").count())
        == expected
    )


def test_forecast_beats_prior_year_monthly_mean_baseline(spark, data_dir):
    prior_year_df = load_usable_requests(spark, data_dir).where(
        F.col("request_year") == HOLDOUT_YEAR - 1
    )
    totals = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            prior_year_df.groupBy("borough", "complaint_type").count()
        )
    }
    rows = collect_sorted_tuples(analyses.forecast_monthly_demand(spark, data_dir))
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == 12 * len({row[:2] for row in rows})
    )
    actual, forecast, baseline = np.array(
        [(*row[3:], totals.get(row[:2], 0) / 12) for row in rows]
    ).T
    assert forecast.min() >= 0
    assert np.mean((forecast - actual) ** 2) < np.mean((baseline - actual) ** 2)


def test_forecast_captures_seasonality_and_is_robust_to_outliers(spark):
    seasonal_rows = [
        (None, "Heat", year, 1) for year in range(2021, 2025) for _ in range(12)
    ]
    steady_rows = [
        ("BRONX", "Tree", year, month)
        for year in range(2021, 2025)
        for month in range(1, 13)
        for _ in range(10)
    ]
    spike_rows = [("BRONX", "Tree", 2022, 8)] * 60
    schema = (
        "borough string, complaint_type string, request_year int, request_month int"
    )
    forecast_df = demand_forecast.forecast_year(
        make_dataframe(spark, schema, seasonal_rows + steady_rows + spike_rows), 2025
    )
    forecast = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            forecast_df, "complaint_type", "month_start", "forecast_requests"
        )
    }
    assert forecast["Heat", date(2025, 1, 1)] == pytest.approx(12, rel=0.15)
    assert forecast["Heat", date(2025, 7, 1)] == pytest.approx(0, abs=0.01)
    assert forecast["Tree", date(2025, 8, 1)] == pytest.approx(10, rel=0.15)
