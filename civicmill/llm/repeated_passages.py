"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

Building a suffix array for the whole corpus would shuffle several integers per byte. However, only
matches of a minimum length matter, and suffixes that match for that length share an anchor (see
``minimizers``). The array is therefore partitioned by anchor and each part is built independently:

1. List the anchors in one scan. Suffixes whose anchor occurs only once cannot match and are dropped.
2. Shuffle the remaining suffixes by anchor, packed into segments. Each task sorts its suffixes and
   computes the LPF of each from its neighbours in suffix order.
3. Merge the bytes covered by factors of the minimum length into spans and remove them.

Hashes are only used for partitioning. Every match is verified on the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.llm.arrays import (
    blobs,
    lengths_to_offsets,
    run_offsets,
    expand_indices,
    batch_slices,
    segment_sums,
    find_true_runs,
)
from civicmill.llm.corpus import map_grouped_batches, with_row_keys
from civicmill.llm.minimizers import Segments, find_segments
from civicmill.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from civicmill.llm.texts import TextBuffer, map_texts, make_text_udf, iter_text_chunks
from civicmill.operators.columns import union_all
from civicmill.operators.joins import Lookup
from civicmill.sources.scratch import (
    store,
    materialize_with_metrics,
    materialize_result,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
RANGES_SCHEMA = "key long, start long, end long"

# Batch size for sorting the suffixes of multiple anchors together.
SUFFIXES_PER_BATCH = 1 << 13


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    max_suffixes: int = 1 << 17,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs at an earlier position.

    Positions are ordered by ``doc_id`` and offset. If ``keep_first`` is false, the first occurrence
    is removed too. Texts are compared as UTF-8 bytes. Matches are found on the original input; they
    may overlap or occur within one document, but never cross document boundaries. No task sorts more
    than about ``max_suffixes`` suffixes at once, however frequent a passage is.

    For each row, returns ``doc_id``, ``n_bytes``, the removed byte ``spans``, the ``kept_bytes`` and
    their decoded ``text``, where any character split by a removal is replaced with U+FFFD.

    Null text is treated as empty. Rows with duplicate or null IDs are treated as separate documents,
    with null IDs ordered last; if two rows are identical, one counts as the later occurrence. Empty
    input returns an empty result. Other columns are ignored.
    """
    keyed, key = with_row_keys(docs.select("doc_id", "text"))
    texts = keyed.select(
        F.col(key).alias("key"),
        "doc_id",
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    search = _RepeatedPassageSearch(min_bytes, keep_first, max_suffixes)
    spans = Lookup.of(
        materialize_result(docs.sparkSession, lambda: search.spans(texts), "spans"),
        "key",
    )
    with_spans = spans.join(texts, spread_by=None).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    )
    kept_bytes = make_text_udf(_remove_spans, "binary")("bytes", "spans")
    deduplicated = with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept_bytes"),
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """Stages of a repeated-passage search. ``start`` and ``end`` bound the start offsets of a segment's suffixes."""

    window: int
    keep_first: bool
    max_suffixes: int

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return the ``spans`` to remove for each ``key``, omitting keys with none."""
        slack = self.window // 2
        full_texts = texts.withColumn("start", F.lit(0))
        anchors = store(self._segments(full_texts, slack, with_bytes=False), "anchors")
        repeated_anchors = (
            anchors.groupBy("anchor")
            .agg(
                F.sum(1 + F.col("periodic").cast("int")).alias("copies"),
                F.expr("sum(end - start) AS suffixes"),
            )
            .filter("copies > 1")
            .select(
                "anchor",
                "copies",
                (F.col("suffixes") > self.max_suffixes).alias("crowded"),
            )
        )
        candidates = Lookup.of(repeated_anchors, "anchor").shuffle_join(
            anchors, "inner", spread_by="key", counted_in="copies"
        )
        candidates = candidates.select("key", "start", "end", "crowded")
        candidates, metrics = materialize_with_metrics(
            candidates, "suspects", crowded=F.count_if("crowded")
        )

        substrings = store(self._fetch(texts, candidates), "stretches")
        to_sort = [self._segments(substrings.filter("NOT crowded"), slack)]
        repeated_ranges = []
        if metrics["crowded"]:
            for distinct_segments, duplicate_ranges in self._thin_out(
                substrings.filter("crowded"), slack
            ):
                to_sort.append(distinct_segments)
                repeated_ranges.append(duplicate_ranges)
        segments = union_all(
            df.select("anchor", "key", "start", "bytes") for df in to_sort
        )
        find_repeats = partial(
            _sort_by_anchor, window=self.window, keep_first=self.keep_first
        )
        repeated_ranges.append(
            map_grouped_batches(segments, "anchor", find_repeats, RANGES_SCHEMA)
        )
        return _merge_ranges(
            union_all(repeated_ranges).withColumn(
                "end", F.col("end") + self.window - 1
            ),
            "key",
        )

    def _fetch(self, texts: DataFrame, ranges: DataFrame) -> DataFrame:
        """Fetch the substrings covering each range's windows in one join, keeping ``crowded`` ranges separate."""
        with_spans = Lookup.of(_merge_ranges(ranges, "key", "crowded"), "key").join(
            texts, "inner", spread_by=None
        )
        substring = F.substring(
            "bytes", F.col("start") + 1, F.col("end") - F.col("start") + self.window - 1
        )
        return with_spans.select("*", F.inline("spans")).select(
            "key", "crowded", "start", substring.alias("bytes")
        )

    def _segments(
        self, substrings: DataFrame, slack: int, with_bytes: bool = True
    ) -> DataFrame:
        window = self.window

        def extract_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_text_chunks(batch["bytes"]):
                    if segments := find_segments(texts, window, slack):
                        yield _segment_rows(
                            batch[rows], texts, segments, window if with_bytes else None
                        )

        schema = f"{RANGES_SCHEMA}, anchor long, periodic boolean{', bytes binary' if with_bytes else ''}"
        return map_texts(
            substrings.select("key", "start", "bytes"), extract_segments, schema
        )

    def _thin_out(
        self, substrings: DataFrame, slack: int
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Split up skewed anchors, yielding segments to sort and known duplicate ranges at each iteration.

        Identical segments are deduplicated, since only the first needs sorting. Anchors that remain skewed
        are replaced with longer ones, until an anchor spans the whole window and all its segments are identical.
        """
        while True:
            segments = store(self._segments(substrings, slack), "crowded")
            first_occurrence = F.min(F.struct("key", "start", "end")).alias("first")
            grouped = segments.groupBy("anchor", "bytes").agg(
                first_occurrence, F.count("*").alias("copies")
            )
            distinct_segments = store(
                grouped.select("anchor", "bytes", "copies", "first.*"), "firsts"
            )
            unresolved = (
                distinct_segments
                if self.keep_first
                else distinct_segments.filter("copies = 1")
            )
            duplicate_ranges = segments.select("key", "start", "end").join(
                unresolved, ["key", "start"], "left_anti"
            )

            anchor_sizes = distinct_segments.groupBy("anchor").agg(
                F.expr("sum(end - start) AS suffixes")
            )
            skewed_anchors = Lookup.of(
                anchor_sizes.filter(F.col("suffixes") > self.max_suffixes).select(
                    "anchor"
                ),
                "anchor",
            )
            if skewed_anchors.is_empty() or not slack:
                yield distinct_segments, duplicate_ranges
                return
            yield skewed_anchors.join(
                distinct_segments, "left_anti", spread_by="key"
            ), duplicate_ranges
            substrings = skewed_anchors.join(
                distinct_segments, "left_semi", spread_by="key"
            )
            slack = slack // 4


def _segment_rows(
    substrings: pa.RecordBatch,
    texts: TextBuffer,
    segments: Segments,
    window: int | None,
) -> pa.RecordBatch:
    """Build segment rows with document-relative offsets, including their bytes if ``window`` is given."""
    shift = (substrings["start"].to_numpy() - texts.bounds[:-1])[segments.text]
    columns = {
        "key": substrings["key"].take(segments.text),
        "start": segments.start + shift,
        "end": segments.end + shift,
        "anchor": segments.anchor,
        "periodic": segments.periodic,
    }
    if window:
        ranges = zip(segments.start.tolist(), (segments.end + window - 1).tolist())
        columns["bytes"] = pa.array(
            [texts.data[start:end] for start, end in ranges], pa.binary()
        )
    return pa.record_batch(columns)


def _sort_by_anchor(
    segments: pa.RecordBatch, window: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    anchor_offsets = run_offsets(segments["anchor"].to_numpy())
    suffix_counts = (
        pc.binary_length(segments["bytes"]).to_numpy().astype(np.int64) - window + 1
    )
    results = []
    for anchor_slice in batch_slices(
        segment_sums(suffix_counts, anchor_offsets), SUFFIXES_PER_BATCH
    ):
        batch = segments[
            anchor_offsets[anchor_slice.start] : anchor_offsets[anchor_slice.stop]
        ]
        results.append(
            _find_repeated_ranges(
                batch.sort_by([("key", "ascending"), ("start", "ascending")]),
                window,
                keep_first,
            )
        )
    yield pa.concat_batches(results)


def _find_repeated_ranges(
    segments: pa.RecordBatch, window: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the ranges of suffixes with a match of at least ``window`` bytes. Segments must be in corpus order.

    Negating the positions makes the LPF computation find later occurrences instead of earlier ones.
    """
    texts = TextBuffer.of(segments["bytes"])
    suffix_counts = np.diff(texts.bounds) - window + 1
    segment_idx, offsets = expand_indices(suffix_counts)
    suffix_array, lcp = sort_suffixes(
        texts.data, texts.bounds[segment_idx] + offsets, window
    )
    match_lengths = longest_previous_factors(suffix_array, lcp, window)
    if not keep_first:
        match_lengths = np.maximum(
            match_lengths, longest_previous_factors(-suffix_array, lcp, window)
        )
    is_repeat = np.empty(len(suffix_array), bool)
    is_repeat[suffix_array] = match_lengths >= window
    run_starts, run_ends = find_true_runs(is_repeat, lengths_to_offsets(suffix_counts))
    starts = segments["start"].to_numpy()[segment_idx[run_starts]] + offsets[run_starts]
    keys = segments["key"].take(segment_idx[run_starts])
    return pa.record_batch(
        {"key": keys, "start": starts, "end": starts + run_ends - run_starts}
    )


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge each group's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.select(
        *group_cols, "start", "end", (F.col("start") > prev_max_end).alias("opens")
    )
    numbered = flagged.withColumn(
        "span",
        F.count_if("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    spans = numbered.groupBy(*group_cols, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(texts: TextBuffer, spans: pa.ListArray) -> pa.BinaryArray:
    span_counts = spans.value_lengths().to_numpy()
    text_offsets = np.repeat(texts.bounds[:-1], span_counts)
    starts, ends = (
        text_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(texts.data)])
    kept_bytes = np.frombuffer(
        b"".join(texts.data[start:end] for start, end in gaps), np.uint8
    )
    return blobs(
        kept_bytes,
        texts.bounds
        - lengths_to_offsets(
            segment_sums(ends - starts, lengths_to_offsets(span_counts))
        ),
    )
