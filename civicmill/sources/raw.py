"""Raw tables in a data folder, each stored as a Parquet file or folder named after the table."""

from pyspark.sql import DataFrame, SparkSession


def raw_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service request snapshot, one row per exported record."""
    return spark.read.parquet(raw_path(data_dir, "service_requests"))


def read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tax lots, one row per exported record."""
    return spark.read.parquet(raw_path(data_dir, "tax_lots"))


def write_raw_tables(requests: DataFrame, lots: DataFrame, data_dir: str) -> None:
    """Write the raw tables to ``data_dir``. Raw tables are immutable, so this fails if they already exist."""
    requests.write.parquet(raw_path(data_dir, "service_requests"))
    lots.write.parquet(raw_path(data_dir, "tax_lots"))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request versions published after the snapshot."""
    return spark.read.parquet(feed_path(data_dir))


def feed_path(data_dir: str) -> str:
    return raw_path(data_dir, "request_updates")
