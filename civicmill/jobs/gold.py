"""Publish the nine Gold tables and run reports on them."""

import logging
from collections.abc import Collection, Mapping
from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from civicmill.jobs.layout import OutputFolder
from civicmill.operators.gates import (
    QualityGateError,
    compare_counts,
    count_rows_per_table,
)
from civicmill.plans.categories import apply_merges
from civicmill.plans.gold import (
    GOLD_TABLES,
    RECONCILIATION_CHECKS,
    build_gold,
    select_gold_base,
    totals,
)
from civicmill.plans.reports import REPORTS, build_headline_rankings
from civicmill.session import run_concurrently
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.scratch import scratch_scope
from civicmill.sources.tables import ParquetTable

log = logging.getLogger(__name__)


def publish_gold(
    silver: ParquetTable,
    output: OutputFolder,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    may_be_empty: Collection[str] = (),
    sample_percent: int | None = None,
    merges: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the Gold tables from published Silver, or a sample of it, and return the written tables.

    Fails if Silver or any table not listed in ``may_be_empty`` is empty. A single repeated problem
    guarantees a row in every table, so that is checked before overwriting the existing tables.
    If ``merges`` from ``propose_merges`` is given, categories are mapped to their canonical names.
    """
    requests = select_gold_base(read_silver(silver))
    with scratch_scope(output.spark):
        if merges is not None:
            requests = apply_merges(requests, merges)
        tables = build_gold(requests, thresholds, sample_percent)
        _require_non_empty(
            {
                name: tables[name]
                for name in ("property_profile", "property_repeat_problems")
            },
            may_be_empty,
        )
        written = output.overwrite(tables)
    _require_non_empty(written, may_be_empty)
    log.info("Published %d Gold tables in %s.", len(written), output.path)
    return written


def read_silver(silver: ParquetTable) -> DataFrame:
    """Read the published Silver table. Fails if it is missing or empty."""
    try:
        requests = silver.read()
    except AnalysisException as error:
        raise QualityGateError(f"There is no Silver table at {silver.path}.") from error
    _require_non_empty({silver.path: requests})
    return requests


def reconcile_totals(silver: ParquetTable, gold: OutputFolder) -> DataFrame:
    """Reconcile each published Gold table's totals with Silver. Expect mismatches after an upsert into Silver."""
    return compare_counts(
        totals(silver.read(), gold.read(list(RECONCILIATION_CHECKS))),
        RECONCILIATION_CHECKS,
    )


def register_gold_views(gold: OutputFolder) -> dict[str, DataFrame]:
    """Register the published Gold tables as temporary views of the same name, and return them."""
    tables = gold.read(GOLD_TABLES)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables


def answer_questions(gold: OutputFolder) -> DataFrame:
    """Return the headline rankings for the five questions, using only the published Gold tables."""
    for name, row_count in count_rows_per_table(register_gold_views(gold)).collect():
        log.info("%s has %d rows.", name, row_count)
    return build_headline_rankings(
        {name: gold.spark.table(name) for name in GOLD_TABLES}
    )


def run_report(gold: OutputFolder, name: str) -> DataFrame:
    """Run one of the ``REPORTS``, passing it the published Gold tables that match its parameter names."""
    report = REPORTS[name]
    return report(
        **gold.read(
            [table for table in signature(report).parameters if table in GOLD_TABLES]
        )
    )


def _require_non_empty(
    tables: Mapping[str, DataFrame], may_be_empty: Collection[str] = ()
) -> None:
    spark = next(iter(tables.values())).sparkSession
    empty_flags = run_concurrently(spark, *(table.isEmpty for table in tables.values()))
    if empty_tables := [
        name
        for name, is_empty in zip(tables, empty_flags, strict=True)
        if is_empty and name not in may_be_empty
    ]:
        raise QualityGateError(f"These tables are empty: {', '.join(empty_tables)}")
