"""Audit tables written alongside Silver so that a run's results can be traced later.

| Table | Contents |
|---|---|
| ``quality_evidence`` | Row reconciliation, reason codes, lot rejections, match coverage and row counts per export |
| ``refused_exports`` | Rejected exports and their missing columns |
| ``source_files`` | Each source file's path and size, with the run's as-of time and time zone |
| ``silver_checks`` | The counts used in Silver's quality checks |
| ``silver_schema`` | Silver's columns and types |
| ``cleaning_examples`` | The most common changes that cleaning made to each field |

They are computed from the written tables, without rescanning the raw data.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.times import to_timestamp_column
from civicmill.jobs.layout import (
    DATE_QUARANTINE,
    ID_QUARANTINE,
    LOT_QUARANTINE,
    QUALITY_EVIDENCE,
    SILVER,
)
from civicmill.operators.columns import union_all, union_with_label
from civicmill.operators.gates import compare_counts
from civicmill.plans import quality
from civicmill.plans.silver import PUBLISHING_CHECKS


class RawSource(NamedTuple):
    """A raw table and its lineage metadata.

    ``files`` has a ``path`` and ``size_bytes`` per file. ``exports`` has the ``file_name``, ``records``
    and ``missing_columns`` of every CSV export, including rejected ones.
    """

    rows: DataFrame
    files: DataFrame
    exports: DataFrame


def as_raw_source(raw: RawSource | DataFrame) -> RawSource:
    """Wrap a DataFrame with its input files, if any, and no exports. Return a ``RawSource`` unchanged."""
    if isinstance(raw, RawSource):
        return raw
    input_files = raw.sparkSession.read.format("binaryFile").load(
        [unquote(uri) for uri in raw.inputFiles()]
    )
    empty_exports = raw.sparkSession.sql(
        "SELECT '' AS file_name, 0L AS records, '' AS missing_columns LIMIT 0"
    )
    return RawSource(
        raw,
        input_files.select("path", F.col("length").alias("size_bytes")),
        empty_exports,
    )


def build_audit_tables(
    written: Mapping[str, DataFrame],
    counts: Mapping[str, int],
    requests: RawSource,
    lots: RawSource,
    as_of: datetime,
    zone: str,
) -> dict[str, DataFrame]:
    """Build the six audit tables from the ``written`` Silver and quarantine tables and their check ``counts``."""
    silver = written[SILVER]
    sources = {"requests": requests, "lots": lots}
    rejected = quality.classify_tagged_requests(
        union_all([written[ID_QUARANTINE], written[DATE_QUARANTINE]]), as_of, zone
    )
    file_sections = {"request_file": requests.exports, "lot_file": lots.exports}
    exports = union_with_label(
        "dataset", {name: source.exports for name, source in sources.items()}
    )
    files = union_with_label(
        "dataset", {name: source.files for name, source in sources.items()}
    )

    columns = [
        {"position": position, "column_name": name, "data_type": dtype}
        for position, (name, dtype) in enumerate(silver.dtypes, 1)
    ]
    counts_df, schema_df = (
        silver.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
        for rows in ([counts], columns)
    )
    return {
        QUALITY_EVIDENCE: quality.build_audit_report(
            silver, rejected, written[LOT_QUARANTINE], file_sections
        ),
        "refused_exports": exports.filter(F.col("missing_columns") != ""),
        "source_files": files.withColumns(
            {"as_of": to_timestamp_column(as_of, zone), "source_time_zone": F.lit(zone)}
        ),
        "silver_checks": compare_counts([counts_df], PUBLISHING_CHECKS),
        "silver_schema": schema_df,
        "cleaning_examples": quality.get_most_common_changes(silver),
    }
