"""End-to-end tests for the CLI commands and their exit codes."""

import csv
import shlex
from datetime import datetime
from pathlib import Path

import pytest

from civicmill.cli import COMMANDS, main
from civicmill.sources.schemas import FEED_SCHEMA
from civicmill.sources.tables import ParquetTable
from tests.building import LOT_A, lot, request, make_version, write_parquet
from tests.comparing import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")

REPEAT_REQUESTS = [request(month, datetime(2021, month, 1)) for month in (1, 2, 3)]


def write_csv(path: Path, records: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([records[0], *map(dict.values, records)])


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory with CSV exports and an update feed."""
    write_csv(tmp_path / "requests/good.csv", REPEAT_REQUESTS)
    write_csv(tmp_path / "lots/good.csv", [lot(LOT_A)])
    write_parquet(
        tmp_path / "feed/first.parquet", FEED_SCHEMA, [make_version(1, 0, request(4))]
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_full_load_merge_and_reporting_end_to_end(run, tmp_path, caplog, capsys):
    write_csv(tmp_path / "requests/incomplete.csv", [{"unique_key": "9"}])
    assert (
        run(
            "run --format csv --requests ~/requests --lots ~/lots --output ~/out --as-of 2026-10-12"
        )
        == 0
    )
    assert "incomplete.csv" in caplog.text
    assert "The Gold stage succeeded" in caplog.text

    assert run("merge --updates ~/feed --format csv --lots ~/lots --output ~/out") == 0
    assert run("refresh-profiles --output ~/out") == 0
    assert run("check-gold --silver ~/out/silver_requests --gold ~/out") == 1
    assert "demand_by_area_month, expected=4, actual=3" in caplog.messages[-1]
    assert "property_profile" not in caplog.messages[-1]

    assert run("gold --silver ~/out/silver_requests --output ~/out") == 0
    assert run("check-gold --silver ~/out/silver_requests --gold ~/out") == 0
    assert run("answers --gold ~/out") == 0
    assert "Pothole" in capsys.readouterr().out
    assert run("report repeat_rate --gold ~/out") == 0
    assert "100.0" in capsys.readouterr().out
    assert run("sql 'SELECT bbl FROM property_profile' --gold ~/out") == 0
    assert LOT_A in capsys.readouterr().out


def test_every_rejected_file_is_logged_and_recorded(spark, run, tmp_path, caplog):
    names = [f"bad{number:02}.csv" for number in range(25)]
    for name in names:
        write_csv(tmp_path / "lots" / name, [{"bbl": LOT_A}])
    assert (
        run("run --format csv --requests ~/requests --lots ~/lots --output ~/out") == 0
    )
    assert all(name in caplog.text for name in names)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/refused_exports"), "file_name", "records"
    ) == [(name, 1) for name in names]


def test_interrupted_merge_fails_readers_and_reruns_without_data_loss(
    spark, run, tmp_path, caplog
):
    write_csv(
        tmp_path / "requests/older.csv",
        [request(8, datetime(2020, 1, 1)), request(9, datetime(2022, 1, 1))],
    )
    merge_command = "merge --updates ~/feed --format csv --lots ~/lots --output ~/out"
    assert (
        run("silver --format csv --requests ~/requests --lots ~/lots --output ~/out")
        == 0
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ParquetTable, "_publish", None)
        assert run(merge_command) == 1
    for reader_command in (
        "gold --output ~/out",
        "check-gold --gold ~/out",
        "analyses --output ~/out",
    ):
        assert run(f"{reader_command} --silver ~/out/silver_requests") == 1
        assert "has not ended" in caplog.messages[-1]
    assert run(merge_command) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/silver_requests"), "request_id"
    ) == [(key,) for key in "123489"]


def test_category_merges_are_proposed_from_silver_and_applied_to_gold(
    spark, run, tmp_path
):
    write_csv(tmp_path / "requests/plural.csv", [request(9, problem="Potholes")])
    silver_option = "--silver ~/out/silver_requests"
    assert (
        run(
            "silver --format csv --requests ~/requests --lots ~/lots --output ~/out --time-zone Europe/Paris"
        )
        == 0
    )
    assert (
        run(f"query merge_equivalent_categories {silver_option} --save ~/merges") == 0
    )
    assert run(f"gold {silver_option} --output ~/out --merges ~/merges") == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/property_repeat_problems"), "request_count"
    ) == [(4,)]
    assert run("directory --output ~/out") == 0
    assert (
        run(f"analyses {silver_option} --output ~/out --only demand_trend_by_zip") == 0
    )
    assert run(f"query profile_requests {silver_option}") == 1


def test_missing_column_or_path_fails_without_writing_output(run, tmp_path, caplog):
    assert run("check-headers --requests ~/requests --lots ~/lots") == 0
    assert run("check-headers --requests ~/requests --lots ~/lots --exact") == 1
    write_csv(tmp_path / "lots/incomplete.csv", [{"bbl": LOT_A}])
    assert (
        run("silver --format csv --requests ~/requests --lots ~/lots --output ~/out")
        == 1
    )
    assert "missing_columns=borough,landuse" in caplog.messages[-1]
    assert (
        run(
            "run --format csv --requests ~/requests --lots ~/lots/incomplete.csv --output ~/out"
        )
        == 1
    )
    assert (
        run(
            "refresh --requests ~/nowhere --updates ~/feed --lots ~/nowhere --output ~/out"
        )
        == 1
    )
    assert run("gold --silver ~/nowhere --output ~/out") == 1
    assert not (tmp_path / "out").exists()


def test_stream_processes_available_updates_and_terminates(spark, run, tmp_path):
    assert run("stream-latest --updates ~/feed --output ~/out") == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/current_requests"), "request_id"
    ) == [("4",)]


def test_convert_and_query_do_not_overwrite_existing_output(spark, run, tmp_path):
    for command in (
        "convert --requests ~/requests --lots ~/lots",
        "query profile_numeric --save ~/result",
    ):
        assert [run(f"{command} --data ~/data") for _ in range(2)] == [0, 1]
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: civicmill {command}" in capsys.readouterr().out
