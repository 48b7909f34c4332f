"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from civicmill.llm.texts import map_texts
from civicmill.sources.scratch import store, materialize_with_metrics


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns of the same name."""
    return df.withColumns({name: struct[name] for name in names})


def hash_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2**53


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which operators use to choose their shard count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_row_keys(docs: DataFrame, *tie_breakers: str) -> tuple[DataFrame, str]:
    """Add a unique 64-bit row key that increases with ``doc_id``; return the DataFrame and the key column's name.

    If a scan of ``doc_id`` shows that the IDs are unique, non-null integers, they are used as keys.
    Otherwise the rows are numbered and materialised, with null IDs last and duplicate IDs ordered
    deterministically by the text and the tie-breakers.
    """
    key = unique_column_name(docs, "row_key")
    num_rows, num_distinct_ids = docs.agg(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if num_rows == num_distinct_ids and isinstance(
        docs.schema["doc_id"].dataType, IntegralType
    ):
        return docs.withColumn(key, F.col("doc_id").cast("long")), key

    ordered = docs.orderBy(
        F.asc_nulls_last("doc_id"),
        F.xxhash64("text", *tie_breakers),
        F.spark_partition_id(),
    )
    id_cols = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("number")
    numbered = store(ordered.select(F.struct("*").alias("row"), *id_cols), "numbered")
    partition_stats = numbered.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("number").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    offsets = F.broadcast(
        partition_stats.select("part", (preceding_rows - F.col("first")).alias("shift"))
    )
    return (
        numbered.join(offsets, "part").select(
            "row.*", (F.col("number") + F.col("shift")).alias(key)
        ),
        key,
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by ID hash, returning ``doc_id``, ``label`` and ``text``.

    Null IDs and labels are ignored. IDs are deduplicated, keeping the minimum label and text.
    """
    deduped_labels = (
        labels.filter(F.isnotnull(label_col))
        .groupBy("doc_id")
        .agg(F.min(F.col(label_col).cast("int")).alias("label"))
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    matched_labels, metrics = materialize_with_metrics(
        matched_labels, "labels", rows=F.count("*")
    )
    # Without this prefilter, every partition would send its local top-k rows to the task that applies the limit.
    candidates = matched_labels.filter(
        hash_uniform(seed, "doc_id") * metrics["rows"] < 2 * max_rows + 100
    )
    sampled = candidates.orderBy(hash_uniform(seed, "doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def map_grouped_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches sorted by an integer key, never splitting a group across batches.

    Intended for many small groups, where the overhead of one call per group would dominate. The
    caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            keys = rows[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield from func(rows[:last_group_start])
            pending = [rows[last_group_start:]]
        for rows in pending:
            yield from func(rows)

    return map_texts(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )
