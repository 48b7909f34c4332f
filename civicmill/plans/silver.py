"""Silver layer: one cleaned row per usable request, enriched with the attributes of its tax lot."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.cleaning.disposition import quality_columns_for_usable
from civicmill.cleaning.lifecycle import clean_lifecycle
from civicmill.cleaning.lots import (
    LOT_ATTRIBUTES,
    OPTIONAL_AREA_COLUMNS,
    LOCATION_COLUMNS,
)
from civicmill.cleaning.request_fields import (
    clean_lot_key,
    clean_request_fields,
    has_valid_id,
    parse_lot_key,
    request_id,
)
from civicmill.functions.labels import first_matching_label
from civicmill.functions.times import UTC_ZONE, parse_timestamp, utc_date
from civicmill.operators.columns import alias_columns, add_codegen_barrier
from civicmill.operators.gates import compare_counts, count_rows, require_columns
from civicmill.operators.gathering import cluster_and_join
from civicmill.operators.joins import Lookup
from civicmill.operators.packing import with_packed_text
from civicmill.plans.screening import (
    ScreeningResult,
    RequestScreeningResult,
    screen_lots,
    screen_requests,
)
from civicmill.session import run_concurrently
from civicmill.sources.schemas import LOTS, REQUESTS

SILVER_LOT_ATTRIBUTES = (
    *LOT_ATTRIBUTES,
    *OPTIONAL_AREA_COLUMNS.values(),
    *LOCATION_COLUMNS.values(),
)
UNMATCHED_DEFAULTS = {"lot_match_status": "unmatched"}

# Requests at the same lot share lot attributes, address and coordinates, so sorting by lot improves compression.
WRITE_SORT_ORDER = ("request_year", "request_month", "bbl", "created_at")

# Reconciliation checks that must pass before publishing Silver: each first count must equal the sum of the rest.
PUBLISHING_CHECKS = {
    "requests_conserved": (
        "raw_requests",
        "silver_rows",
        "rejected_ids",
        "rejected_dates",
    ),
    "lots_conserved": ("raw_lots", "lookup_rows", "rejected_lots"),
    "lot_keys_unique": ("lookup_rows", "lookup_keys"),
    "enrichment_keeps_rows": ("accepted_requests", "silver_rows"),
    "request_ids_unique": ("silver_rows", "silver_ids"),
}

# Two of the same checks on the raw data. They are allowed to fail, and show what deduplication prevents.
RAW_DATA_CHECKS = {
    "raw_ids_unique": ("raw_valid_ids", "raw_distinct_ids"),
    "raw_lots_keep_rows": ("silver_rows", "rows_with_raw_lots"),
}


@dataclass(frozen=True)
class Silver:
    """The Silver table with its source data and rejected rows."""

    raw_requests: DataFrame
    raw_lots: DataFrame
    screened: RequestScreeningResult
    lots: ScreeningResult
    lookup: Lookup
    as_of: datetime
    zone: str

    @cached_property
    def joined(self) -> DataFrame:
        """The usable raw requests joined to their lots. Cleaning preserves the row count, so the checks skip it."""
        return enrich_requests(clean_lot_key(self.screened.usable), self.lookup)

    @cached_property
    def requests(self) -> DataFrame:
        """The Silver table. Cleaning and enrichment widen the rows, so both run after the single shuffle."""
        enriched = _enrich_and_cluster_by_month(self.screened.usable, self.lookup)
        with_lifecycle = clean_lifecycle(
            add_codegen_barrier(enriched), self.as_of, self.zone
        )
        cleaned = clean_request_fields(add_codegen_barrier(with_lifecycle))
        null_update_metadata = {
            "last_update_id": F.lit(None).cast("long"),
            "last_published_at": F.lit(None).cast("timestamp"),
        }
        return (
            add_quality_columns(cleaned)
            .withColumns(null_update_metadata)
            .sortWithinPartitions(*WRITE_SORT_ORDER)
        )

    def counts(self) -> tuple[DataFrame, ...]:
        """Return single-row DataFrames with the counts needed by ``PUBLISHING_CHECKS``, plus ``matched_rows``."""
        return (
            self.screened.counts,
            count_rows(self.raw_lots, "raw_lots"),
            count_rows(self.screened.rejected_ids, "rejected_ids"),
            count_rows(self.screened.rejected_dates, "rejected_dates"),
            count_rows(self.lots.rejected, "rejected_lots"),
            self.lots.accepted.agg(
                *alias_columns(
                    lookup_rows=F.count("*"), lookup_keys=F.count_distinct("bbl")
                )
            ),
            *self._joined_counts(),
        )

    def checks(self) -> DataFrame:
        """Return one row per publishing or raw data check. Use ``enforce_checks`` to raise on failures."""
        raw_id_counts = self.raw_requests.filter(has_valid_id()).agg(
            *alias_columns(
                raw_valid_ids=F.count("*"),
                raw_distinct_ids=F.count_distinct(request_id()),
            )
        )
        # Derive the size of the join with all raw lots from per-key counts to avoid a row-level join.
        lot_key_counts = self.raw_lots.groupBy(parse_lot_key("bbl").alias("bbl")).agg(
            F.count("*").alias("copies")
        )
        joined_rows = F.sum(F.col("count") * F.coalesce("copies", F.lit(1)))
        raw_join_count = (
            self.joined.groupBy("bbl")
            .count()
            .join(lot_key_counts, "bbl", "left")
            .agg(F.coalesce(joined_rows, F.lit(0)).alias("rows_with_raw_lots"))
        )
        return compare_counts(
            [*self.counts(), raw_id_counts, raw_join_count],
            PUBLISHING_CHECKS | RAW_DATA_CHECKS,
        )

    def _joined_counts(self) -> list[DataFrame]:
        """Count the join's rows, distinct IDs and matches. Pre-aggregate by key if the lookup can't be broadcast."""
        distinct_id_count = F.count_distinct("request_id").alias("silver_ids")
        if self.lookup.is_small():
            return [
                self.joined.agg(
                    distinct_id_count,
                    *alias_columns(
                        silver_rows=F.count("*"), matched_rows=F.count_if(is_matched())
                    ),
                )
            ]

        def sum_or_zero(column: Column) -> Column:
            return F.coalesce(F.sum(column), F.lit(0))

        usable = self.screened.usable
        row_count = F.col("count")
        counts_per_lot = self.lookup.join(
            clean_lot_key(usable).groupBy("bbl").count(), spread_by=None
        )
        totals = alias_columns(
            silver_rows=sum_or_zero(row_count),
            matched_rows=sum_or_zero(F.when(is_matched(), row_count)),
        )
        return [usable.agg(distinct_id_count), counts_per_lot.agg(*totals)]


def build_silver(
    requests: DataFrame, lots: DataFrame, as_of: datetime, zone: str = UTC_ZONE
) -> Silver:
    """Validate, clean and join the two raw tables. Source timestamps are local times in ``zone``."""
    require_columns(requests, REQUESTS.required, "the requests")
    require_columns(lots, LOTS.required, "the lots")

    def prepare_lots() -> tuple[ScreeningResult, Lookup]:
        screened = screen_lots(lots)
        return screened, lot_lookup(screened.accepted)

    screened_requests, (screened_lots, lookup) = run_concurrently(
        requests.sparkSession,
        lambda: screen_requests(requests, as_of, zone),
        prepare_lots,
    )
    return Silver(requests, lots, screened_requests, screened_lots, lookup, as_of, zone)


def add_quality_columns(enriched: DataFrame) -> DataFrame:
    """Add each usable request's ``quality_status``, ``quality_reason_codes`` and ``match_detail``."""
    return enriched.withColumns(
        {**quality_columns_for_usable(), "match_detail": match_detail()}
    )


def lot_lookup(
    usable_lots: DataFrame, attributes: Sequence[str] = SILVER_LOT_ATTRIBUTES
) -> Lookup:
    """Build the lot attribute lookup for ``enrich_requests``. With fewer attributes, more lots can be broadcast."""
    columns = [
        F.col(name).alias(f"lot_{name}" if name in LOT_ATTRIBUTES else name)
        for name in attributes
    ]
    return Lookup.of(
        usable_lots.select("bbl", F.lit("matched").alias("lot_match_status"), *columns),
        "bbl",
    )


def enrich_requests(requests: DataFrame, lots: Lookup) -> DataFrame:
    """Left join lot attributes to requests on the already cleaned lot key. Requests with no lot are marked unmatched."""
    return lots.join(add_codegen_barrier(requests), spread_by="request_id").fillna(
        UNMATCHED_DEFAULTS
    )


def is_matched() -> Column:
    """Return whether a Silver request matched a lot."""
    return F.col("lot_match_status") == "matched"


def match_detail() -> Column:
    """Return ``matched``, or the reason a Silver request did not match a lot."""
    status = F.col("bbl_status")
    rules = {
        "matched": is_matched(),
        "missing_bbl": status == "missing",
        "invalid_bbl": status == "invalid",
    }
    return first_matching_label(rules, otherwise="unmatched_valid_bbl")


def _enrich_and_cluster_by_month(raw_requests: DataFrame, lots: Lookup) -> DataFrame:
    """Like ``enrich_requests``, but cluster by month so tasks don't each write a file to every month partition."""
    month = F.trunc(utc_date(parse_timestamp(F.trim("created_date"))), "month")

    def cluster_and_enrich(packed: DataFrame) -> DataFrame:
        with_month = add_codegen_barrier(packed).withColumn("_month", month)
        if lots.is_small():
            return enrich_requests(
                clean_lot_key(with_month.hint("rebalance", "_month").drop("_month")),
                lots,
            )
        joined = cluster_and_join(
            clean_lot_key(with_month), "_month", lots, spread_by="request_id"
        )
        return joined.drop("_month").fillna(UNMATCHED_DEFAULTS)

    return with_packed_text(
        raw_requests,
        cluster_and_enrich,
        needed=["request_id", "created_date", "bbl", "bbl_raw"],
    )
