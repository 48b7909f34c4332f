"""Intermediate tables shared by multiple queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.cleaning.request_fields import request_id
from civicmill.jobs.layout import OutputFolder
from civicmill.operators.sampling import sample_by_key
from civicmill.plans import properties, screening, silver
from civicmill.session import run_concurrently
from civicmill.settings import SNAPSHOT_AS_OF
from civicmill.sources.raw import read_lots, read_requests
from civicmill.sources.scratch import scratch_path, store, materialize_result


def load_usable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Silver requests without lot attributes."""
    return screening.get_usable_requests(read_requests(spark, data_dir), SNAPSHOT_AS_OF)


def load_usable_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one cleaned row per valid, unambiguous lot key."""
    return screening.get_usable_lots(read_lots(spark, data_dir))


def compute_silver_requests(
    spark: SparkSession,
    data_dir: str,
    *lot_attributes: str,
    sample_percent: int | None = None
) -> DataFrame:
    """Compute the Silver requests with only the given lot attributes, without publishing them.

    Duplicates share an ID, so sampling by ID can run before deduplication.
    """
    raw_requests = sample_by_key(
        read_requests(spark, data_dir), request_id(), sample_percent
    )
    requests, lots = run_concurrently(
        spark,
        lambda: screening.get_usable_requests(raw_requests, SNAPSHOT_AS_OF),
        lambda: silver.lot_lookup(load_usable_lots(spark, data_dir), lot_attributes),
    )
    return silver.enrich_requests(requests, lots)


def combine_problems_and_activity(
    spark: SparkSession,
    data_dir: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Combine repeat problems for all lot keys with property activity, cleaning the requests only once."""

    def aggregate_and_combine() -> DataFrame:
        aggregates = properties.preaggregate_requests(
            load_usable_requests(spark, data_dir), carried=()
        )
        aggregates = store(aggregates.drop("durations", "hundredths"), "tallies")
        activity = properties.compute_activity(
            aggregates, load_usable_lots(spark, data_dir), weight=F.col("requests")
        )
        return combine(
            properties.find_repeat_problems_from_aggregates(aggregates), activity
        )

    return materialize_result(spark, aggregate_and_combine, "repeats")


def resolve_output_folder(spark: SparkSession, path: str | None) -> OutputFolder:
    """The given folder, or a new one under ``spark.checkpoint.dir`` that goes when the application ends."""
    return OutputFolder(spark, path or scratch_path(spark, "output"))
