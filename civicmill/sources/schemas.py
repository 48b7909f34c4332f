"""Schemas for the two raw datasets and the request change feed."""

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Dataset:
    """The schema of a raw export: its ordered string columns and the subset required for cleaning."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])


REQUESTS = Dataset(
    name="requests",
    columns=(
        "unique_key",
        "created_date",
        "closed_date",
        "agency",
        "agency_name",
        "problem",
        "problem_detail",
        "additional_details",
        "location_type",
        "incident_zip",
        "incident_address",
        "street_name",
        "cross_street_1",
        "cross_street_2",
        "intersection_street_1",
        "intersection_street_2",
        "address_type",
        "city",
        "landmark",
        "facility_type",
        "status",
        "due_date",
        "resolution_description",
        "resolution_action_updated_date",
        "community_board",
        "council_district",
        "police_precinct",
        "bbl",
        "borough",
        "x_coordinate",
        "y_coordinate",
        "open_data_channel_type",
        "park_facility_name",
        "park_borough",
        "vehicle_type",
        "taxi_company_borough",
        "taxi_pick_up_location",
        "bridge_highway_name",
        "bridge_highway_direction",
        "road_ramp",
        "bridge_highway_segment",
        "latitude",
        "longitude",
        "location_point",
    ),
    required=(
        "unique_key",
        "created_date",
        "closed_date",
        "agency",
        "problem",
        "problem_detail",
        "incident_zip",
        "status",
        "community_board",
        "bbl",
        "borough",
    ),
)

LOTS = Dataset(
    name="lots",
    columns=(
        "bbl",
        "borough",
        "tax_block",
        "tax_lot",
        "address",
        "postcode",
        "landuse",
        "bldgclass",
        "unitsres",
        "unitstotal",
        "numbldgs",
        "numfloors",
        "lotarea",
        "bldgarea",
        "resarea",
        "comarea",
        "yearbuilt",
    ),
    required=(
        "bbl",
        "borough",
        "landuse",
        "bldgclass",
        "unitsres",
        "unitstotal",
        "numbldgs",
        "lotarea",
        "bldgarea",
        "yearbuilt",
    ),
)

# The only header in downloaded files whose snake_case form differs from its column name.
COLUMN_NAME_OVERRIDES = {"location": "location_point"}

# Each request version holds the full record at that point, plus its update ID and publication time.
FEED_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("published_at", TimestampType()),
        *REQUESTS.schema,
    ]
)
