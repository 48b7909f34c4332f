"""Tests for streaming jobs across multiple micro-batches and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civicmill.jobs.layout import OutputFolder
from civicmill.queries.catalog import QUERIES
from civicmill.queries.plain_sql import load_sql
from civicmill.settings import FEED_AS_OF
from civicmill.sources.change_log import ChangeLog
from civicmill.sources.schemas import FEED_SCHEMA
from civicmill.streaming import repeat_alerts
from civicmill.streaming.feed import read_feed
from tests.building import (
    LOT_A,
    cleaned_requests,
    lot,
    raw_lots,
    request,
    make_version,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.stopping import stopped_at

FINAL_WRITE_BY_JOB = {
    "stream_validate_requests": (OutputFolder, "overwrite"),
    "stream_latest_requests": (ChangeLog, "upsert"),
    "stream_daily_demand": (ChangeLog, "upsert"),
    "stream_repeat_problems": (ChangeLog, "upsert"),
}


@pytest.mark.parametrize("name", FINAL_WRITE_BY_JOB)
def test_streaming_with_replay_matches_batch_result(spark, odd_data, tmp_path, name):
    for table in ("service_requests.parquet", "tax_lots.parquet"):
        (tmp_path / table).symlink_to(Path(odd_data, table))
    feed_dir = tmp_path / "request_updates.parquet"
    feed_table = pq.read_table(f"{odd_data}/request_updates.parquet")
    feed_dir.mkdir()
    query_args = spark, str(tmp_path), str(tmp_path / "output")

    pq.write_table(feed_table[400:], feed_dir / "first.parquet")
    with stopped_at(*FINAL_WRITE_BY_JOB[name], after=True):
        QUERIES[name](*query_args)
    pq.write_table(feed_table[:450], feed_dir / "second.parquet")
    assert_same_rows(QUERIES[name](*query_args), run_sql(load_sql(name), odd_data))


def test_emits_alert_when_request_count_reaches_repeat_threshold(
    spark, tmp_path, output
):
    """Each daily run receives a history that includes all prior days, simulating Silver after a merge."""
    requests_by_id, lots_df = {1: request(1)}, raw_lots(spark, [lot(LOT_A)])
    counts_by_day, rows_read = [], []
    for day, request_ids in enumerate([[2, 2], [3], [4]]):
        history_df = cleaned_requests(spark, requests_by_id.values())
        requests_by_id |= {
            key: request(key, datetime(2026, 10, 1)) for key in request_ids
        }
        versions = [
            make_version(day * 10 + i, day, requests_by_id[key])
            for i, key in enumerate(request_ids)
        ]
        write_parquet(tmp_path / "feed" / f"{day}.parquet", FEED_SCHEMA, versions)
        feed_df = read_feed(spark, str(tmp_path / "feed"), files_per_batch=1)
        query = repeat_alerts.start(feed_df, history_df, lots_df, output, FEED_AS_OF)
        query.awaitTermination()
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        counts_by_day.append(
            collect_sorted_tuples(repeat_alerts.table(output).read(), "request_count")
        )
    assert counts_by_day == [[], [(3,)], [(4,)]]
    assert rows_read == [2 + 1, 1, 1], "only the first micro-batch reads the history"
