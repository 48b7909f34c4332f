"""Tests for reading CSV exports. The files are synthetic, and most are deliberately malformed."""

import csv
import gzip
from pathlib import Path

import pytest

from civicmill.operators.gates import QualityGateError
from civicmill.session import temporary_settings
from civicmill.sources.csv_exports import CsvExports
from civicmill.sources.raw import read_lots
from civicmill.sources.schemas import LOTS, Dataset
from tests.comparing import assert_same_rows, collect_records, collect_sorted_tuples


@pytest.fixture
def exports(spark, tmp_path):
    """Return a factory that writes the given files to a temporary directory and opens it as ``CsvExports``."""

    def make_exports(files: dict[str, str], **options) -> CsvExports:
        for name, text in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        return CsvExports(spark, str(tmp_path), **options)

    return make_exports


def test_malformed_lines_are_kept(exports):
    cases = {
        '1,"x, ""y""", z ': ("1", 'x, "y"', " z "),
        "2": ("2", None, None),
        "3,x,y,surplus": ("3", "x", "y"),
        '4,"",': ("4", None, None),
        '5,back\\slash\\,in"side': ("5", "back\\slash\\", 'in"side'),
        '6,"cut, off': ("6", "cut, off", None),
        'rest",x': ('rest"', "x", None),
        "#8,x,\t": ("#8", "x", "\t"),
        '9,"""",""""""': ("9", '"', '""'),
        ",,": (None, None, None),
        "a,b,c": ("a", "b", "c"),
    }
    df = exports({"one.csv": "\n  \na,b,c\n\n" + "\n".join(cases) + "\n \n"}).read_text(
        ["a", "b", "c"]
    )
    assert [
        tuple(row.values()) for row in collect_records(df.drop("file_name"))
    ] == list(cases.values())


def test_tab_only_line_is_treated_as_header_if_first_and_skipped_otherwise(exports):
    reader = exports(
        {"later.csv": "a\n\t\n\x01 \n1\n", "first.csv": " \n\t\n\t\na\n1\n"}
    )
    assert collect_sorted_tuples(reader.check_required(["a"])) == [
        ("first.csv", "a", False),
        ("later.csv", "", True),
    ]
    assert collect_sorted_tuples(reader.read_text(["a", "\t"])) == [
        ("first.csv", None, "1"),
        ("first.csv", None, "a"),
        ("later.csv", "1", None),
    ]


def test_line_with_21000_fields_drops_only_extra_fields(exports):
    long_value = 'y,""' * 9000
    df = exports(
        {
            "wide.csv": f'a,b\n1,"x,y"{",z" * 21_000}\n2,"{long_value}"{"," * 21_000}\n3\n'
        }
    ).read_text(["a", "b"])
    assert collect_sorted_tuples(df, "a", "b") == [
        ("1", "x,y"),
        ("2", 'y,"' * 9000),
        ("3", None),
    ]


def test_hidden_files_that_spark_ignores_are_rejected(exports, caplog):
    reader = exports(
        {"a.csv": "a\n1\n", "_b.csv": "a\n2\n", ".c.csv": "a\n3\n", "_SUCCESS": ""}
    )
    assert collect_sorted_tuples(reader.check_required(["a"])) == [
        (".c.csv", "a", False),
        ("_b.csv", "a", False),
        ("a.csv", "", True),
    ]
    assert collect_sorted_tuples(reader.read_text(["a"])) == [("a.csv", "1")]
    assert "_b.csv" in caplog.text


def test_strict_check_reports_count_of_omitted_failures(exports):
    with pytest.raises(QualityGateError, match="further_failures=5"):
        exports({f"{number}.csv": "b\n" for number in range(25)}).check_required(
            ["a"], strict=True
        )


def test_each_file_is_parsed_with_its_own_header(exports, either_join):
    files = {
        "plain.csv": "a,b\r\n1,2\r\n",
        "with space+%.csv": 'b,"a"\n4,3\n',
        "odd.csv.gz": "A,b,b,extra\n5,6,7,8\n",
        "marked.csv": "﻿a,b\n9,0\n",
        "parts/0.csv": "a,b\nx,y\n",
        "parts/1.csv": "a,b\nx,y\n",
        "blank.csv": "\n",
    }
    assert collect_sorted_tuples(exports(files).read_text(["a", "b"])) == [
        ("marked.csv", "9", "0"),
        ("odd.csv.gz", None, "6"),
        *[("parts", "x", "y")] * 2,
        ("plain.csv", "1", "2"),
        ("with space+%.csv", "3", "4"),
    ]


def test_csv_round_trip_preserves_rows_across_input_splits(
    spark, city_data, tmp_path: Path
):
    lots = read_lots(spark, city_data).replace("", None)
    with (tmp_path / "lots.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([LOTS.columns, *collect_sorted_tuples(lots)])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert_same_rows(
            CsvExports(spark, str(tmp_path / "lots.csv")).read_complete(LOTS), lots
        )


def test_header_checks(exports):
    headers = {
        "same": "a,b,c",
        "swapped": "b,a,c",
        "twice": "a,b,c,c",
        "other": "A,b,,x,x",
        "blank": " \n",
    }
    reader = exports(headers)
    assert collect_sorted_tuples(reader.check_drift(["a", "b", "c"])) == [
        ("blank", 0, "a,b,c", "", False, False),
        ("other", 5, "a,c", "A,,x,x", False, False),
        ("same", 3, "", "", False, True),
        ("swapped", 3, "", "", True, False),
        ("twice", 4, "", "", True, False),
    ]
    failed = reader.check_required(["c", "b"]).filter("NOT passed")
    assert collect_sorted_tuples(failed, "file_name", "missing_columns") == [
        ("blank", "c,b"),
        ("other", "c"),
    ]
    with pytest.raises(QualityGateError, match="file_name=other, missing_columns=c"):
        reader.check_required(["c", "b"], strict=True)
    with pytest.raises(QualityGateError, match="swapped"):
        reader.check_drift(["a", "b", "c"], strict=True)


def test_rejected_files_are_logged_and_skipped(exports, caplog):
    reader = exports(
        {"good": "a,b\n01, 1e1 \n02,NaN\n", "swapped": "b,a\n3,03\n", "short": "b\n4\n"}
    )
    assert collect_sorted_tuples(
        reader.read_declared(["a", "b"], numeric=["b"]), "a", "b"
    ) == [("01", 10.0), ("02", None)]
    assert "swapped" in caplog.text
    caplog.clear()
    assert collect_sorted_tuples(
        reader.read_complete(Dataset("pairs", ("a", "b"), ("a",))), "a"
    ) == [("01",), ("02",), ("03",)]
    assert "'file_name': 'short', 'missing_columns': 'a'" in caplog.text


def test_single_value_in_any_file_widens_inferred_type(exports):
    reader = exports(
        {
            "first": "int,bigint,double,huge,text,empty\n-2147483648,1,1,1,1,\n007,1,1,1,1,\n",
            "second": f'text,huge,double,bigint\n"1,000",{2**63},1e3,2147483648\n',
        }
    )
    assert collect_sorted_tuples(reader.infer_types()) == [
        ("bigint", "bigint", 3),
        ("double", "double", 3),
        ("empty", "string", 0),
        ("huge", "double", 3),
        ("int", "int", 2),
        ("text", "string", 3),
    ]
    assert reader.read_inferred(["int", "double"]).dtypes[1:] == [
        ("int", "int"),
        ("double", "double"),
    ]


def test_titled_headers_map_to_column_names(exports):
    reader = exports(
        {"one": "Unique Key,Problem (old name),BBL,Location\n1,2,3,4\n"},
        titled_headers=True,
    )
    assert collect_sorted_tuples(
        reader.read_declared(["unique_key", "problem", "bbl", "location_point"])
    ) == [("one", *"1234")]


def test_empty_path_or_directory_raises(spark, exports):
    with pytest.raises(ValueError, match="empty"):
        CsvExports(spark, " ")
    with pytest.raises(QualityGateError, match="no CSV files"):
        exports({})
