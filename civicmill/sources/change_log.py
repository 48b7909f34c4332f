"""A keyed table for streaming upserts, with write cost proportional to micro-batch size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.duplicates import get_first_per_key
from civicmill.sources.files import Location
from civicmill.sources.tables import ParquetTable

BATCHES_PER_GENERATION = 100

# Reserved batch ID for the partition that holds a compacted snapshot of all earlier generations.
CARRYOVER_BATCH_ID = -1


@dataclass(frozen=True)
class ChangeLog:
    """A change log that stores each micro-batch's changed rows in a ``generation=G/batch_id=N`` Parquet partition.

    The current row for a key has the highest ``order`` values, with ties broken by the latest batch.
    Every hundredth batch starts a new generation with a snapshot of the current rows. Only the
    latest generation is read, so earlier ones can be deleted.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently: a replay overwrites the batch's partition."""
        generation = batch_id // BATCHES_PER_GENERATION
        if not self._has_begun(generation):
            self._part(generation, CARRYOVER_BATCH_ID).overwrite(self.read())
        self._part(generation, batch_id).overwrite(rows)

    def read(self) -> DataFrame:
        """Return the current row for each key, treating null keys as equal."""
        folders = Location(self.spark, self.path).entries("generation=*")
        generations = sorted(
            (int(name.removeprefix("generation=")) for name, _ in folders), reverse=True
        )
        changes = self.spark.read.parquet(
            f"{self.path}/generation={next(filter(self._has_begun, generations), 0)}"
        )
        return get_first_per_key(
            changes, self.keys, [F.desc(name) for name in (*self.order, "batch_id")]
        ).drop("batch_id")

    def _has_begun(self, generation: int) -> bool:
        return (
            generation == 0 or self._part(generation, CARRYOVER_BATCH_ID).is_complete()
        )

    def _part(self, generation: int, batch_id: int) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/generation={generation}/batch_id={batch_id}"
        )
