"""Incremental updates to published tables between full runs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicmill.functions.times import UTC_ZONE
from civicmill.jobs.layout import SILVER, VERSION_QUARANTINE, OutputFolder
from civicmill.operators.columns import add_missing_columns, alias_columns
from civicmill.operators.duplicates import get_first_per_key
from civicmill.operators.gates import enforce_counts
from civicmill.operators.joins import Lookup
from civicmill.plans.gold import select_gold_base, build_lot_profiles
from civicmill.plans.screening import get_usable_lots
from civicmill.plans.silver import (
    enrich_requests,
    is_matched,
    lot_lookup,
    add_quality_columns,
)
from civicmill.plans.versions import (
    VERSION_ORDER,
    get_latest_usable_versions,
    filter_newer_than_stored,
    screen_versions,
)
from civicmill.session import run_concurrently
from civicmill.settings import DEFAULT_THRESHOLDS, Thresholds
from civicmill.sources.scratch import scratch_scope, store

log = logging.getLogger(__name__)

# The lots whose requests have changed since their profiles were last refreshed.
STALE_LOTS = "stale_lots"
LOT_KEY_SCHEMA = StructType([StructField("bbl", StringType())])


def upsert_silver(
    versions: DataFrame, lots: DataFrame, output: OutputFolder, as_of: datetime
) -> DataFrame:
    """Upsert a batch of request versions into published Silver and return the updated table.

    A request's latest valid version replaces its whole row or is inserted, unless Silver already
    holds that version or a later one, so batches can be replayed or applied out of order. Only the
    affected month partitions are rewritten. Invalid versions are deduplicated and quarantined.
    Timestamps are parsed in Silver's source time zone. Any interrupted merge is completed first.
    """
    silver = output.table(SILVER)
    silver.finish_stopped_merge()
    target = silver.read()
    (zone,) = target.select("source_time_zone").first() or (UTC_ZONE,)
    rejected = screen_versions(versions, as_of, zone).rejected
    version_renames = {name: f"last_{name}" for name in VERSION_ORDER}

    with scratch_scope(output.spark):
        latest, lookup, _ = run_concurrently(
            output.spark,
            lambda: store(
                get_latest_usable_versions(versions, as_of, zone), "latest-versions"
            ),
            lambda: lot_lookup(get_usable_lots(lots)),
            lambda: _quarantine_versions(rejected, output),
        )
        target_versions = target.withColumnsRenamed(
            {target_name: name for name, target_name in version_renames.items()}
        )
        changes = enrich_requests(
            screen_versions(
                filter_newer_than_stored(latest, target_versions), as_of, zone
            ).accepted,
            lookup,
        )
        changes = store(
            _align_to_schema(
                add_quality_columns(changes).withColumnsRenamed(version_renames), target
            ),
            "changes",
        )
        # Record stale lots first, because the merge overwrites a corrected request's previous lot.
        _record_stale_lots(target, changes, output)
        silver.merge(changes, ["request_id"], check=_require_unique_ids)
    log.info("Merged a delivery into %s.", silver.path)
    return silver.read(target.schema)


def refresh_profiles(
    silver: OutputFolder,
    gold: OutputFolder,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recompute the profiles of lots affected by upserts and return the updated table.

    A profile is inserted when a lot gets its first request and deleted when it has none left. Other
    profiles are unchanged. The stale lots table is cleared last, so an interrupted refresh is safe
    to retry.
    """
    profiles = gold.table("property_profile")
    stale_lots = silver.table(STALE_LOTS)
    profiles.finish_stopped_merge()
    schema = profiles.read().schema
    if stale_lots.exists():
        with scratch_scope(gold.spark):
            stale_keys = Lookup.of(stale_lots.read(LOT_KEY_SCHEMA).distinct(), "bbl")
            updates = store(
                _build_lot_profiles(
                    stale_keys,
                    select_gold_base(silver.table(SILVER).read()),
                    thresholds,
                ),
                "profiles",
            )
            profiles.merge(updates, ["bbl"], replacing=stale_keys.table)
            stale_lots.overwrite(stale_keys.table.limit(0))
    return profiles.read(schema)


def _build_lot_profiles(
    lots: Lookup, silver: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Build profiles for ``lots``. For a large lookup, filter after aggregating to avoid reshuffling requests."""
    if lots.is_small():
        return build_lot_profiles(
            lots.join(silver, "left_semi", spread_by="created_at"), thresholds
        )
    # Use an inner join, because Spark would push a semi join back down to the requests.
    return lots.join(build_lot_profiles(silver, thresholds), "inner", spread_by=None)


def _quarantine_versions(rejected: DataFrame, output: OutputFolder) -> None:
    deduplicated = store(
        get_first_per_key(rejected, ["update_id"], [F.col("published_at")]),
        "unusable-versions",
    )
    output.table(VERSION_QUARANTINE).merge(deduplicated, ["update_id"])


def _align_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Align ``df`` to the target table's schema, filling missing columns with nulls."""
    return add_missing_columns(df, target.columns).to(target.schema)


def _record_stale_lots(
    target: DataFrame, changes: DataFrame, output: OutputFolder
) -> None:
    replaced = Lookup.of(changes.select("request_id"), "request_id").join(
        target, "left_semi", spread_by=None
    )
    old_lots, new_lots = (
        df.filter(is_matched()).select("bbl") for df in (replaced, changes)
    )
    output.table(STALE_LOTS).append(old_lots.union(new_lots).distinct())


def _require_unique_ids(merged: DataFrame) -> None:
    counts = merged.agg(
        *alias_columns(
            merged_rows=F.count("*"), merged_ids=F.count_distinct("request_id")
        )
    )
    enforce_counts([counts], {"request_ids_unique": ("merged_rows", "merged_ids")})
