"""Overwrite and merge operations for published Parquet tables.

A table is a plain Parquet folder that any tool can read. Concurrent writers are not supported.
"""

import json
import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmill.operators.gates import QualityGateError
from civicmill.operators.joins import Lookup
from civicmill.operators.positions import (
    build_position_bitmaps,
    row_position_columns,
    exclude_positions,
)
from civicmill.session import clone_session
from civicmill.sources.encodings import STANDARD_WRITE_OPTIONS
from civicmill.sources.files import Location, ManagedFolder

log = logging.getLogger(__name__)

# A merge compacts files below this size in the partitions it rewrites.
SMALL_FILE_BYTES = 512 * 1024

# Input size per merge task. The rows can be twenty times larger in memory.
CHUNK_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table, optionally partitioned by non-null, low-cardinality integer columns such as year and month."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    encoding: Mapping[str, str] | None = None

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def is_complete(self) -> bool:
        """Return whether the last ``overwrite`` completed successfully."""
        return Location(self.spark, f"{self.path}/_SUCCESS").exists()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. Raises if a merge commit is in progress or was interrupted, as rows may be missing."""
        if self._pending_merge():
            raise QualityGateError(
                f"A merge into {self.path} has not ended. If it was stopped, run it again."
            )
        return self._read(self.path, schema)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table, including all existing partitions, and read it back."""
        if self._pending_merge():
            self._journal.write_text("")
        self._write(df, self.path, "static")
        if self.partition_by and not Location(self.spark, self.path).has_folders():
            # An empty partitioned write produces no data files, leaving readers no schema to infer.
            self._write_empty_partition(
                df, "/".join(f"{name}=0" for name in self.partition_by)
            )
        return self._read(self.path, df.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table. Unlike the other writes, this is not idempotent."""
        self._writer(df).parquet(self.path, mode="append")

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        check: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Upsert ``source_df`` into the table by ``keys``, treating null keys as equal.

        If ``replacing`` is given, its keys determine which existing rows are removed, which allows deletes.
        Only partitions that gain or lose a row are rewritten. Their new contents are staged next to
        the table and validated by ``check``, which may raise. The merge is then recorded in a write-ahead
        journal before the data is copied in, so an interrupted merge either has no effect or can be
        recovered from the staged data.
        """
        self.finish_stopped_merge()
        if not self.exists():
            if check:
                check(source_df)
            self.overwrite(source_df)
            return

        merge_key = F.struct(*keys).alias("_key")
        delete_keys = Lookup.of(
            (source_df if replacing is None else replacing).select(merge_key), "_key"
        )
        if delete_keys.is_empty():
            return
        if self.partition_by:
            merged_df, partitions = self._merged_partitions(
                source_df, delete_keys, merge_key
            )
        else:
            target_df = self._read(self.path, source_df.schema).select("*", merge_key)
            merged_df = (
                delete_keys.join(target_df, "left_anti", spread_by=None)
                .drop("_key")
                .unionByName(source_df)
            )
            partitions = []

        staging_folder = ManagedFolder(self.spark, self._work_folder, "staged")
        staged_path = f"{staging_folder.path}/rows"
        try:
            self._write(merged_df, staged_path, "static")
            if check:
                check(self._read(staged_path, source_df.schema))
        except Exception:
            staging_folder.remove()
            raise
        journal_entry = {
            "staged": staged_path,
            "schema": source_df.schema.jsonValue(),
            "partitions": partitions,
        }
        self._journal.write_text(
            json.dumps(journal_entry | {"partition_by": self.partition_by})
        )
        self._publish(staged_path, source_df.schema, partitions)
        staging_folder.remove()

    def finish_stopped_merge(self) -> None:
        """Recover an interrupted merge by publishing its staged data with the partitioning recorded in the journal."""
        if journal_entry := self._pending_merge():
            log.warning(
                "Finishing a stopped merge; %s can be deleted afterwards.",
                journal_entry["staged"],
            )
            target_table = replace(
                self, partition_by=tuple(journal_entry["partition_by"])
            )
            target_table._publish(
                journal_entry["staged"],
                StructType.fromJson(journal_entry["schema"]),
                journal_entry["partitions"],
            )

    def _merged_partitions(
        self, source_df: DataFrame, delete_keys: Lookup, merge_key: Column
    ) -> tuple[DataFrame, list[str]]:
        """Return the merged contents and relative paths of the affected partitions.

        Existing rows are already grouped by partition, so retained rows need no shuffle. Only rows from
        small files are rebalanced with the new rows, to stop the file count from growing with every merge.
        """
        scan_df = self._read_in_portions(self.path, source_df.schema)
        target_df = scan_df.select(
            *source_df.columns,
            merge_key,
            *row_position_columns(),
            F.col("_metadata.file_size").alias("_file_bytes"),
        )
        matched_df = delete_keys.join(
            target_df, "left_semi", spread_by=None
        ).withColumn("_folder", self._folder())
        deletion_bitmaps = build_position_bitmaps(matched_df, "_folder")
        partitions_df = deletion_bitmaps.table.select("_folder").union(
            source_df.select(self._folder())
        )
        partitions = [
            partition_path for (partition_path,) in partitions_df.distinct().collect()
        ]

        retained_df = exclude_positions(
            target_df.filter(self._folder().isin(partitions)), deletion_bitmaps
        )
        is_small_file = F.col("_file_bytes") < SMALL_FILE_BYTES
        small_file_df, large_file_df = (
            retained_df.filter(predicate).select(*source_df.columns)
            for predicate in (is_small_file, ~is_small_file)
        )
        return (
            large_file_df.unionByName(
                small_file_df.unionByName(source_df).hint(
                    "rebalance", *self.partition_by
                )
            ),
            partitions,
        )

    def _read_in_portions(self, path: str, schema: StructType) -> DataFrame:
        """Read with small input splits so that the sort before a partitioned write does not spill."""
        session = clone_session(
            self.spark, {"spark.sql.files.maxPartitionBytes": str(CHUNK_BYTES)}
        )
        return session.read.schema(schema).parquet(path)

    def _publish(
        self, staged_path: str, schema: StructType, partitions: list[str]
    ) -> None:
        staged_df = (
            self._read_in_portions(staged_path, schema)
            if self.partition_by
            else self._read(staged_path, schema)
        )
        self._write(staged_df, self.path, "dynamic" if self.partition_by else "static")
        for partition_path in partitions:
            # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
            if not Location(self.spark, f"{staged_path}/{partition_path}").exists():
                self._write_empty_partition(staged_df, partition_path)
        self._journal.write_text("")

    def _pending_merge(self) -> dict | None:
        """Return the pending journal entry, if any. An empty or partially written entry means the table is intact."""
        journal = self._journal
        try:
            return json.loads(journal.read_text()) if journal.exists() else None
        except json.JSONDecodeError:
            return None

    @property
    def _work_folder(self) -> str:
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, "_merges", name)

    @property
    def _journal(self) -> Location:
        return Location(self.spark, f"{self._work_folder}/pending.json")

    def _read(self, path: str, schema: StructType | None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(path)
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*schema.names) if self.partition_by else df

    def _folder(self) -> Column:
        """Return each row's partition path, such as ``year=2021/month=3``."""
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in self.partition_by)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(
            **(self.encoding or STANDARD_WRITE_OPTIONS)
        ).partitionBy(*self.partition_by)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        self._writer(df).option("partitionOverwriteMode", overwrite_mode).parquet(
            path, mode="overwrite"
        )

    def _write_empty_partition(
        self, template_df: DataFrame, partition_path: str
    ) -> None:
        template_df.drop(*self.partition_by).limit(0).write.parquet(
            f"{self.path}/{partition_path}", mode="overwrite"
        )
