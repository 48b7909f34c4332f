"""Tests comparing the generic operators to brute-force results on both the small-data and large-data code paths."""

import re
from collections import Counter
from fractions import Fraction
from itertools import groupby
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F

from civicmill.functions.numbers import rounded_ratio
from civicmill.operators.changes import diff_rows
from civicmill.operators.components import connected_components
from civicmill.operators.duplicates import (
    drop_non_unique_keys,
    deduplicate_stream,
    deduplicate_by_key,
    flag_duplicates,
    flag_non_unique_keys,
    split_duplicate_candidates,
)
from civicmill.operators.frequent import find_heavy_hitters
from civicmill.operators.gates import (
    QualityGateError,
    compare_counts,
    count_rows,
    enforce_checks,
    enforce_counts,
)
from civicmill.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from civicmill.operators.ranking import (
    desc_nulls_last_order,
    add_row_numbers,
    get_top_n,
    get_top_n_per_group,
)
from civicmill.operators.runs import collapse_runs
from civicmill.operators.sampling import sample_by_key
from civicmill.session import temporary_settings
from civicmill.sources.scratch import store
from tests.building import make_dataframe
from tests.comparing import physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def copies() -> list[tuple[str | None, int]]:
    """Return skewed key-value pairs: one hot key has a third of the rows, many of them exact duplicates."""
    rng = Random(1)
    keys = [
        *(f"k{rng.randrange(300)}" for _ in range(350)),
        *["hot"] * 200,
        *[None] * 50,
    ]
    return [(key, rng.randrange(20)) for key in rng.sample(keys, len(keys))]


def min_value_per_key(rows) -> Counter:
    return Counter(
        {
            key: value for key, value in sorted(rows, key=lambda row: -row[1]) if key
        }.items()
    )


def count_rows_per_task(df, task_col) -> list[int]:
    return [count for _, count in collect_sorted_tuples(df.groupBy(task_col).count())]


def test_deduplicate_by_key(spark, copies, either_join):
    deduplicated_df = deduplicate_by_key(
        make_dataframe(spark, "key string, value int", copies), "key", F.col("value")
    )
    assert Counter(collect_sorted_tuples(deduplicated_df)) == min_value_per_key(copies)


@pytest.mark.parametrize("max_copies", [2, 1000])
def test_flag_duplicates_accounts_for_every_row(spark, copies, either_join, max_copies):
    split = split_duplicate_candidates(
        make_dataframe(spark, "key string, value int", copies).repartition(5),
        "key",
        F.col("value") < 3,
        max_copies,
    )
    unique_rows = collect_sorted_tuples(split.clear)
    flagged_rows = collect_sorted_tuples(
        flag_duplicates(split, F.col("value"), "dropped")
    )
    assert Counter(unique_rows) + Counter(
        row[:2] for row in flagged_rows if not row[2]
    ) == min_value_per_key(copies)
    assert Counter(unique_rows) + Counter(row[:2] for row in flagged_rows) == Counter(
        copies
    )
    assert (split.all_rows, split.clear_rows) == (
        len(copies),
        len(unique_rows),
    ) and all(value >= 3 for _, value in unique_rows)


@pytest.mark.parametrize("rows", [[], [("a", 1), ("b", 1)]])
def test_unique_keys_produce_no_duplicate_candidates(spark, rows):
    split = split_duplicate_candidates(
        make_dataframe(spark, "key string, value int", rows), "key"
    )
    assert (
        collect_sorted_tuples(split.clear),
        collect_sorted_tuples(split.doubtful),
        split.all_rows,
    ) == (rows, [], len(rows))


@pytest.mark.parametrize("key", ["hot", None])
def test_hot_key_duplicates_are_distributed_across_tasks(spark, key):
    df = store(
        spark.range(0, 9000, numPartitions=1).withColumn(
            "key", F.lit(key).cast("string")
        ),
        "one-file",
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        flagged_df = store(
            flag_duplicates(
                split_duplicate_candidates(df, "key", max_copies=100),
                F.col("id"),
                "dropped",
            ),
            "marked",
        )
    assert collect_sorted_tuples(flagged_df.filter("NOT dropped"), "id") == (
        [(0,)] if key else []
    )
    assert max(count_rows_per_task(flagged_df, F.input_file_name())) < 9000 / 3


def test_stream_is_pre_deduplicated_per_input_partition_without_python_udfs(
    spark, copies, tmp_path
):
    df = make_dataframe(spark, "key string, value int", copies)
    received = []
    df.repartition(4).write.parquet(f"{tmp_path}/feed")
    deduplicated_df = deduplicate_stream(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/feed"), ["key"]
    )
    writer = deduplicated_df.writeStream.foreachBatch(
        lambda batch_df, _: received.extend(collect_sorted_tuples(batch_df, "key"))
    )
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", f"{tmp_path}/state")
        .start()
    )
    query.awaitTermination()
    assert Counter(received) == Counter({(key,) for key, _ in copies})
    plan = query._jsq.explainInternal(False)
    assert re.search(r"hashpartitioning\(key#\d+, _origin", plan) and not re.search(
        "Arrow|Python", plan
    )


def test_all_rows_with_non_unique_keys_are_dropped_or_flagged(
    spark, copies, either_join
):
    df = make_dataframe(spark, "key string, value int", copies)
    counts = Counter(key for key, _ in copies if key)
    assert collect_sorted_tuples(drop_non_unique_keys(df, "key")) == sorted(
        row for row in copies if counts[row[0]] == 1
    )
    flagged_df = flag_non_unique_keys(df, "key", "repeated", spread_by="value")
    assert Counter(collect_sorted_tuples(flagged_df)) == Counter(
        (key, value, counts[key] > 1) for key, value in copies
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, copies, either_join, how):
    df = make_dataframe(spark, "key string, value int", copies)
    lookup_df = make_dataframe(
        spark,
        "key string, label int",
        [("hot", 0), (None, 1), *((f"k{n}", n) for n in range(0, 400, 2))],
    )
    joined_df = Lookup.of(lookup_df, "key").join(df, how, spread_by="value")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("counted_in", [None, "count"])
def test_large_lookup_is_not_broadcast_and_hot_key_is_salted(spark, counted_in):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup = Lookup.of(df.groupBy("key").count(), "key")
    settings = {
        BROADCAST_LIMIT_SETTING: str(lookup.size_bytes - 1),
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined_df = lookup.join(df, spread_by="id", counted_in=counted_in)
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert max(count_rows_per_task(joined_df, F.spark_partition_id())) < 30_000 / 4


@pytest.mark.parametrize("max_rows", [10, 10_000])
@pytest.mark.parametrize("within", [(), ("team",)])
def test_add_row_numbers(spark, max_rows, within):
    rng = Random(2)
    rows = [
        (rng.choice(["a", "b", None]), f"n{i:03}", rng.randrange(9)) for i in range(200)
    ]
    group_counts, expected = Counter(), {}
    for team, name, _ in sorted(rows, key=lambda row: (-row[2], row[1])):
        group_counts[within and team] += 1
        expected[name] = group_counts[within and team]
    scores = make_dataframe(spark, "team string, name string, score int", rows)
    ranked_df = add_row_numbers(
        scores, desc_nulls_last_order("score", "name"), within, max_rows
    )
    assert dict(collect_sorted_tuples(ranked_df, "name", "place")) == expected


def test_top_n_sorts_nulls_last(spark):
    rows = [(1, "b", 5), (1, None, 5), (1, "a", 5), (2, "c", None), (2, "d", 1)]
    scores = make_dataframe(spark, "team int, name string, score int", rows)
    order = desc_nulls_last_order("score", "name")
    assert collect_sorted_tuples(get_top_n(scores, 4, order), "place", "name") == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "d"),
    ]
    assert collect_sorted_tuples(
        get_top_n_per_group(scores, 1, order, ["team"]), "team", "name"
    ) == [(1, "a"), (2, "d")]


@pytest.mark.parametrize("max_key_rows", [5, 10_000])
def test_collapse_runs(spark, max_key_rows):
    rng = Random(3)
    values = {
        "steady": ["a"] * 150,
        "restless": rng.choices(["a", "a", "b", None], k=300),
        "single": [None],
    }
    rows = [
        (key, value, i // 2, i) for key in values for i, value in enumerate(values[key])
    ]
    expected = []
    for key in values:
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), key=lambda row: row[1]
            )
        ]
        end_times = [run[0][2] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][1], run[0][2], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]
    observations = make_dataframe(
        spark,
        "key string, value string, time int, number int",
        rng.sample(rows, len(rows)),
    )
    runs = collapse_runs(observations, "key", "value", "time", "number", max_key_rows)
    assert Counter(collect_sorted_tuples(runs)) == Counter(expected)


def test_connected_components(spark):
    rng = Random(4)
    chain = rng.sample(range(200), 200)
    star_edges = [(500, leaf) for leaf in range(400, 500)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star_edges,
        *random_edges,
        *random_edges[:5],
        (900, 900),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    roots = connected_components(
        make_dataframe(spark, "one int, other int", edges), "one", "other"
    )
    assert collect_sorted_tuples(roots.table) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        make_dataframe(spark, "one int, other int", []), "one", "other"
    ).table.isEmpty()


def test_heavy_hitters_are_exact(spark):
    values = [*range(100, 1000), *[1] * 81, *[2] * 10, *[3] * 9]
    heavy_hitters = find_heavy_hitters(
        make_dataframe(spark, "value int", [(value,) for value in values]),
        "value",
        one_in=100,
    )
    assert collect_sorted_tuples(heavy_hitters) == [(1, 81), (2, 10)]


def test_diff_rows(spark):
    schema = "key int, a string, b string"
    before_df = make_dataframe(
        spark, schema, [(1, "x", None), (2, "x", None), (3, None, None)]
    )
    after_df = make_dataframe(
        spark, schema, [(1, "x", None), (2, None, "y"), (4, None, None)]
    )
    changes = collect_sorted_tuples(diff_rows(before_df, after_df, "key", ["a", "b"]))
    assert changes == [(2, "changed", ("a", "b")), (3, "removed", ()), (4, "added", ())]


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in (*range(-30, 31), 201, 10**9 + 1)
        for denominator in (3, 8, 200, 2**63 - 1)
    ]
    expected = {(1, 0): None, (1, -2): None, (None, 2): None}
    for numerator, denominator in pairs:
        magnitude = (
            floor(Fraction(abs(numerator) * 100, denominator) + Fraction(1, 2)) / 100
        )
        expected[numerator, denominator] = magnitude if numerator >= 0 else -magnitude
    ratios = make_dataframe(spark, "top long, bottom long", expected).withColumn(
        "ratio", rounded_ratio("top", "bottom")
    )
    assert {
        (numerator, denominator): ratio
        for numerator, denominator, ratio in collect_sorted_tuples(ratios)
    } == expected


def test_larger_key_sample_is_superset_of_smaller_sample(spark):
    keys = spark.range(5000).select(F.col("id").cast("string"))
    small_sample, large_sample = (
        set(collect_sorted_tuples(sample_by_key(keys, "id", percent)))
        for percent in (1, 10)
    )
    assert small_sample < large_sample
    assert 400 < len(large_sample) < 600
    assert sample_by_key(keys, "id").count() == 5000
    with pytest.raises(ValueError, match="between 0 and 100"):
        sample_by_key(keys, "id", 101)


def test_failed_count_checks_report_expected_and_actual_counts(spark):
    counts = [
        count_rows(spark.range(row_count), name)
        for name, row_count in {"source": 5, "kept": 3, "rejected": 2}.items()
    ]
    passing_checks = {"conserved": ("source", "kept", "rejected")}
    failing_checks = {"all_kept": ("source", "kept")}
    assert enforce_counts(counts, passing_checks) == {
        "source": 5,
        "kept": 3,
        "rejected": 2,
    }
    assert collect_sorted_tuples(
        compare_counts(counts, passing_checks | failing_checks)
    ) == [("all_kept", 5, 3, False), ("conserved", 5, 5, True)]
    with pytest.raises(QualityGateError, match="all_kept, expected=5, actual=3"):
        enforce_counts(counts, passing_checks | failing_checks)
    with pytest.raises(QualityGateError, match="all_kept, expected=5, actual=3"):
        enforce_checks(compare_counts(counts, passing_checks | failing_checks))
