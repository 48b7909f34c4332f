"""Publish the property directory, used to look up and assess lots that appear in rankings."""

from pyspark.sql import DataFrame

from civicmill.cleaning.lots import quality_flags
from civicmill.jobs.layout import PROPERTY_DIRECTORY, OutputFolder
from civicmill.operators.packing import with_packed_text
from civicmill.sources.tables import ParquetTable

# Per-lot metrics: Gold table name -> (metric column, default for lots missing from the table).
GOLD_METRICS = {
    "property_profile": ("total_requests", 0),
    "property_repeat_summary": ("repeated_problem_types", 0),
    "property_peer_comparison": ("is_unusually_high", False),
}


def publish_directory(lookup: ParquetTable, gold: OutputFolder) -> DataFrame:
    """Overwrite the property directory in the Gold folder and return the written table.

    It lists every valid lot, with or without requests: its address, the raw text, value and
    status of each measure, its ``quality_flags`` and its Gold metrics. No requests are read.
    """
    lots = lookup.read().withColumn("quality_flags", quality_flags())
    tables = gold.read(list(GOLD_METRICS))

    def join_gold_metrics(df: DataFrame) -> DataFrame:
        for name, (metric, default) in GOLD_METRICS.items():
            df = df.join(tables[name].select("bbl", metric), "bbl", "left").fillna(
                {metric: default}
            )
        return df

    return gold.table(PROPERTY_DIRECTORY).overwrite(
        with_packed_text(lots, join_gold_metrics, needed=["bbl"])
    )
