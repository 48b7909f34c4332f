"""Additional analyses and models, published directly from the cleaned Silver table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.jobs.gold import read_silver
from civicmill.jobs.layout import OutputFolder
from civicmill.learning import demand_forecast, repeat_risk, resolution_time, segments
from civicmill.operators.columns import alias_columns, union_with_label
from civicmill.plans import (
    addresses,
    categories,
    demand,
    hotspots,
    incidents,
    outcomes,
    properties,
    resolution,
)
from civicmill.session import run_concurrently
from civicmill.settings import HOLDOUT_YEAR
from civicmill.sources.scratch import scratch_scope
from civicmill.sources.tables import ParquetTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisInputs:
    """Valid, cleaned requests and lots (published or computed), with the holdout year for the models."""

    requests: DataFrame
    lots: DataFrame
    as_of: datetime
    holdout_year: int = HOLDOUT_YEAR


ANALYSES: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    "due_date_compliance": lambda inputs: resolution.due_date_compliance(
        inputs.requests, inputs.as_of
    ),
    "resolution_within_targets": lambda inputs: resolution.compute_on_time_resolution_rates(
        inputs.requests, inputs.as_of
    ),
    "resolution_outcomes": lambda inputs: outcomes.summarize_resolution_outcomes(
        inputs.requests
    ),
    "resolution_adjusted_for_mix": lambda inputs: outcomes.compute_delay_by_board(
        inputs.requests
    ),
    "backlog_by_agency_month": lambda inputs: resolution.compute_backlog(
        inputs.requests, inputs.as_of
    ),
    "recurrence_after_closing": lambda inputs: resolution.compute_recurrence_after_closing(
        inputs.requests, inputs.lots
    ),
    "demand_trend_by_zip": lambda inputs: demand.compute_trend_by_zip(inputs.requests),
    "demand_surges": lambda inputs: demand.detect_surges(inputs.requests),
    "approx_demand_rollup": lambda inputs: demand.estimate_affected_properties(
        inputs.requests
    ),
    "complaint_rates_by_building_age": lambda inputs: properties.compute_rates_by_building_age(
        inputs.requests, inputs.lots
    ),
    "demand_hotspot_regions": lambda inputs: hotspots.find_hotspot_regions(
        inputs.requests
    ),
    "link_reports_into_incidents": lambda inputs: incidents.link_reports(
        inputs.requests
    ),
    "merge_equivalent_categories": lambda inputs: categories.propose_merges(
        inputs.requests
    ),
    "merged_repeat_problems": lambda inputs: categories.merged_repeat_problems(
        inputs.requests, inputs.lots
    ),
    "suggest_missing_lots": lambda inputs: addresses.suggest_missing_lots(
        inputs.requests, inputs.lots
    ),
    "forecast_monthly_demand": lambda inputs: demand_forecast.forecast_year(
        inputs.requests, inputs.holdout_year
    ),
    "predict_resolution_hours": lambda inputs: resolution_time.train_and_predict(
        inputs.requests, inputs.holdout_year
    ),
    "predict_repeat_properties": lambda inputs: repeat_risk.score_year(
        inputs.requests, inputs.lots, inputs.holdout_year
    ),
    "cluster_property_needs": lambda inputs: segments.segment_by_agency_mix(
        inputs.requests, inputs.lots
    ),
}

# The analyses published by default, each with a control total for validating its table.
CONTROL_TOTALS = {
    "due_date_compliance": "sum(closed_late)",
    "backlog_by_agency_month": "sum(backlog)",
    "demand_trend_by_zip": "sum(trailing_year_requests)",
    "complaint_rates_by_building_age": "sum(lots_with_requests)",
    "recurrence_after_closing": "sum(recurred)",
    "approx_demand_rollup": "sum(total_requests)",
    "demand_hotspot_regions": "sum(region_cells)",
    "link_reports_into_incidents": "sum(incident_reports)",
    "predict_repeat_properties": "sum(earlier_requests)",
    "cluster_property_needs": "sum(requests)",
    "predict_resolution_hours": "count(predicted_hours)",
}


def load_published_inputs(
    silver: ParquetTable,
    lookup: ParquetTable,
    as_of: datetime,
    holdout_year: int = HOLDOUT_YEAR,
) -> AnalysisInputs:
    """Read the published Silver table and lot lookup. Fails if Silver is missing or empty."""
    return AnalysisInputs(read_silver(silver), lookup.read(), as_of, holdout_year)


def publish_analyses(
    inputs: AnalysisInputs,
    output: OutputFolder,
    names: Sequence[str] = tuple(CONTROL_TOTALS),
) -> dict[str, DataFrame]:
    """Overwrite one table per named analysis and return the written tables. Empty results are allowed."""

    def publish(name: str) -> DataFrame:
        with scratch_scope(output.spark):
            return output.table(name).overwrite(ANALYSES[name](inputs))

    tables = dict(
        zip(
            names,
            run_concurrently(output.spark, *(partial(publish, name) for name in names)),
            strict=True,
        )
    )
    log.info("Published %d analyses in %s.", len(tables), output.path)
    return tables


def compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` of each default analysis table."""
    totals = {
        name: tables[name].agg(
            *alias_columns(
                row_count=F.count("*"),
                control_total=F.coalesce(F.expr(total_expr), F.lit(0)),
            )
        )
        for name, total_expr in CONTROL_TOTALS.items()
    }
    return union_with_label("table_name", totals)
