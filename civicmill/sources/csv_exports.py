"""Reader for a folder of CSV exports whose headers may differ between files.

An export is a single file, or a subfolder of part files that each start with the header. Each physical
line is one record, which keeps large files splittable but means a quoted line break yields two rows.
Malformed lines are kept, padded with nulls or truncated to the header's length. The header is the first
line containing anything other than spaces; later lines with no visible character are skipped. Source
files are never modified.

Spark ignores files whose names start with ``_`` or ``.``. These exports are treated as having no
header, so they are rejected rather than silently skipped.
"""

import csv
import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, islice

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader

from civicmill.functions.labels import decode, first_matching_label
from civicmill.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_decimal
from civicmill.functions.text import is_blank, keep_matching, is_full_match
from civicmill.operators.columns import alias_columns, add_codegen_barrier, union_all
from civicmill.operators.gates import QualityGateError, enforce_checks
from civicmill.operators.joins import Lookup, estimate_total_bytes
from civicmill.session import clone_session
from civicmill.sources.files import Location
from civicmill.sources.schemas import COLUMN_NAME_OVERRIDES, Dataset
from civicmill.sources.scratch import materialize_with_metrics, write_with_metrics

log = logging.getLogger(__name__)

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Disable file splitting and packing so that a task can stop as soon as it has read a header.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1024t",
    "spark.sql.files.openCostInBytes": "1024t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Limit the columns per generated method so that it stays small enough for JIT compilation.
_COLUMNS_PER_METHOD = 20

# Spark's CSV parser fails on lines with over 20,480 fields. Lines up to this size cannot hit that limit.
_SAFE_LINE_BYTES = 20_000

_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|.*\.crc")
_VISIBLE_CHAR_PATTERN = re.compile(r"[^\x00-\x20]")
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,]*+'


class CsvExports:
    """Reader and validator for the CSV exports at a path. Initialization reads only the start of each file."""

    def __init__(self, spark: SparkSession, path: str, titled_headers: bool = False):
        """Scan the headers. Names must match exactly; set ``titled_headers`` to normalize ones like ``Created Date``."""
        if not path or not path.strip():
            raise ValueError("The path of the CSV exports is empty.")
        self._spark = spark
        self._path = path
        headers = self._scan_headers(
            clone_session(spark, _ONE_FILE_PER_TASK), titled_headers
        )
        headers_path, metrics = write_with_metrics(
            headers,
            "headers",
            files=F.count("*"),
            width=F.max(F.size("header")),
            size=estimate_total_bytes(headers),
        )
        self._headers = spark.read.schema(headers.schema).parquet(headers_path)
        if metrics["files"] == 0:
            raise QualityGateError(f"There are no CSV files at {path}.")
        self._fields = [f"_field{index}" for index in range(max(metrics["width"], 1))]
        self._header_bytes = metrics["size"]

    def check_required(
        self, required_columns: Sequence[str], strict: bool = False
    ) -> DataFrame:
        """Report missing required columns for each export. If ``strict``, raise when any are missing."""
        checks = self._export_headers().select(
            "file_name",
            *alias_columns(
                missing_columns=F.array_join(_missing_columns(required_columns), ","),
                passed=_has_all_columns(required_columns),
            ),
        )
        return enforce_checks(checks) if strict else checks

    def check_drift(
        self, expected_columns: Sequence[str], strict: bool = False
    ) -> DataFrame:
        """Report schema drift from the expected header for each export. If ``strict``, raise on any drift."""
        unexpected_columns = F.filter(
            "header", lambda name: ~name.isin(*expected_columns)
        )
        checks = self._export_headers().select(
            "file_name",
            *alias_columns(
                column_count=F.size("header"),
                missing_columns=F.array_join(_missing_columns(expected_columns), ","),
                unexpected_columns=F.array_join(unexpected_columns, ","),
                reordered=_has_all_columns(expected_columns)
                & (F.size(unexpected_columns) == 0)
                & ~_header_equals(expected_columns),
                passed=_header_equals(expected_columns),
            ),
        )
        return enforce_checks(checks) if strict else checks

    def read_text(self, columns: Sequence[str]) -> DataFrame:
        """Read ``file_name`` and the given columns as strings, resolving names against each file's header."""
        for name in self._hidden_exports():
            log.warning(
                "Refused an export at %s: Spark doesn't open a file named %s.",
                self._path,
                name,
            )
        return self._read_columns(self._headers, columns)

    def read_complete(self, dataset: Dataset) -> DataFrame:
        """Read the exports that have the dataset's required columns; log and skip the rest."""
        self._log_refused(self.check_required(dataset.required))
        return self._read_columns(
            self._headers.filter(_has_all_columns(dataset.required)), dataset.columns
        ).drop("file_name")

    def read_with_verdicts(self, dataset: Dataset) -> DataFrame:
        """Read all exports with ``file_name`` and an ``accepted`` flag for the required-column check; log failures."""
        self._log_refused(self.check_required(dataset.required))
        return self._read_columns(
            self._headers,
            dataset.columns,
            _has_all_columns(dataset.required).alias("accepted"),
        )

    def files(self) -> DataFrame:
        """Return the ``path`` and ``size_bytes`` of every file."""
        return self._headers.select(F.col("_file").alias("path"), "size_bytes")

    def read_declared(
        self, columns: Sequence[str], numeric: Iterable[str] = ()
    ) -> DataFrame:
        """Read the exports whose header exactly matches ``columns``; log and skip the rest.

        The ``numeric`` columns are parsed as doubles. Invalid values become null without affecting other fields.
        """
        self._log_refused(self.check_drift(columns))
        df = self._read_columns(self._headers.filter(_header_equals(columns)), columns)
        return df.withColumns({name: parse_decimal(name) for name in numeric})

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type that fits each column's values, and count its non-null values."""
        first_occurrences = F.transform(
            "header",
            lambda name, index: F.when(
                F.array_position("header", name) == index + 1, name
            ),
        )
        header_lookup = Lookup(
            self._headers.select("_file", first_occurrences.alias("column_name")),
            ("_file",),
            self._header_bytes,
        )
        lines = self._lines_with(header_lookup).select(
            "column_name", F.array(*self._fields).alias("value")
        )
        cells = lines.select(F.inline(F.arrays_zip("column_name", "value")))
        header_columns = self._headers.select(F.explode("header").alias("column_name"))
        return (
            cells.unionByName(header_columns, allowMissingColumns=True)
            .filter(F.col("column_name") != "")
            .groupBy("column_name")
            .agg(
                F.max(_type_rank(F.col("value"))).alias("_rank"),
                F.count("value").alias("filled_values"),
            )
            .select(
                "column_name",
                _type_name(F.col("_rank")).alias("inferred_type"),
                "filled_values",
            )
        )

    def read_inferred(self, columns: Sequence[str]) -> DataFrame:
        """Read the columns with ``read_text`` and cast each to its type from ``infer_types``."""
        inferred_types = (
            self.infer_types().filter(F.col("column_name").isin(*columns)).collect()
        )
        return self.read_text(columns).withColumns(
            {name: F.col(name).cast(data_type) for name, data_type, _ in inferred_types}
        )

    def _scan_headers(self, spark: SparkSession, titled_headers: bool) -> DataFrame:
        """Return each file's path, export name and header, parsed from its first non-blank line."""

        def extract_header(
            batches: Iterator[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            # Fetching a second batch exhausts a small file's iterator, which lets Spark reuse the worker.
            if first_batches := list(islice(batches, 2)):
                lines = (
                    line.as_py()
                    for batch in chain(first_batches, batches)
                    for line in batch["value"]
                )
                header = next(lines)
                skipped_line = (
                    None
                    if _VISIBLE_CHAR_PATTERN.search(header)
                    else next(filter(_VISIBLE_CHAR_PATTERN.search, lines), None)
                )
                header_data = {
                    "header": [next(csv.reader([header]))],
                    "_mistaken": pyarrow.array([skipped_line], "string"),
                }
                yield pyarrow.record_batch(
                    {"_file": first_batches[0]["_file"][:1], **header_data}
                )

        file_path = F.col("_metadata.file_path").alias("_file")
        lines = (
            _recursive_reader(spark)
            .text(self._path)
            .select(file_path, "value")
            .filter(~is_blank("value"))
        )
        headers = lines.mapInArrow(
            extract_header, "_file string, header array<string>, _mistaken string"
        )
        files = (
            _recursive_reader(spark)
            .format("binaryFile")
            .load(self._path)
            .select(file_path, F.col("length").alias("size_bytes"))
        )
        files = files.join(headers, "_file", "left").withColumn(
            "file_name", self._export_name()
        )
        if hidden_exports := [
            (f"{self._path}/{name}", name, size)
            for name, size in self._hidden_exports().items()
        ]:
            files = union_all(
                [
                    files,
                    spark.createDataFrame(
                        hidden_exports,
                        "_file string, file_name string, size_bytes long",
                    ),
                ]
            )

        header = F.coalesce("header", F.array())
        return files.withColumn(
            "header",
            F.transform(header, _normalize_header) if titled_headers else header,
        )

    def _hidden_exports(self) -> dict[str, int | None]:
        """Return the names and sizes of entries Spark ignores, excluding its own metadata and empty marker files."""
        entries = Location(self._spark, self._path).entries("[_.]*")
        return {
            name: size
            for name, size in entries
            if size != 0 and not _METADATA_FILE_PATTERN.fullmatch(name)
        }

    def _export_name(self) -> Column:
        """Return the first path segment below the root folder, falling back to the file name."""
        root = re.sub(r"^\w+:/*", "", Location(self._spark, self._path).uri()).rstrip(
            "/"
        )
        first_segment = F.regexp_extract("_file", rf"^\w+:/*\Q{root}\E/([^/]+)", 1)
        name = F.when(first_segment != "", first_segment).otherwise(
            F.substring_index("_file", "/", -1)
        )
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    def _export_headers(self) -> DataFrame:
        return self._headers.select("file_name", "header").distinct()

    def _read_columns(
        self, headers: DataFrame, columns: Sequence[str], *file_columns: Column
    ) -> DataFrame:
        """Select each column by its position in the file's header, referencing only its position range across files."""
        positions = F.transform(
            _names_literal(columns),
            lambda name: F.nullifzero(F.array_position("header", name).cast("int")),
        )
        layouts = headers.select(
            "_file", "file_name", *file_columns, positions.alias("_places")
        )
        ranges_sql = ", ".join(
            f"array(min(_places[{index}]), max(_places[{index}]))"
            for index in range(len(columns))
        )
        materialized_layouts, metrics = materialize_with_metrics(
            layouts,
            "layouts",
            spans=F.expr(f"array({ranges_sql})"),
            size=estimate_total_bytes(layouts),
        )

        def build_column_expr(
            index: int, min_position: int | None, max_position: int | None
        ) -> str:
            if min_position is None:
                return "CAST(NULL AS STRING)"
            return f"elt(_places[{index}] - {min_position - 1}, {', '.join(self._fields[min_position - 1 : max_position])})"

        lines = self._lines_with(
            Lookup(materialized_layouts, ("_file",), metrics["size"])
        )
        column_exprs = (
            f"{build_column_expr(index, *bounds)} AS `{columns[index]}`"
            for index, bounds in enumerate(metrics["spans"])
        )
        for expr_batch in batched(column_exprs, _COLUMNS_PER_METHOD):
            lines = add_codegen_barrier(lines).selectExpr("*", *expr_batch)
        return lines.drop("_file", "_places", *self._fields)

    def _lines_with(self, file_lookup: Lookup) -> DataFrame:
        """Inner join the data lines to the file lookup and parse them into one column per field."""
        truncated_line = F.regexp_extract(
            "_line",
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(self._fields)}}}+",
            0,
        )
        line = F.when(
            F.octet_length("_line") > _SAFE_LINE_BYTES, truncated_line
        ).otherwise(F.col("_line"))
        schema = ", ".join(f"{field} string" for field in self._fields)
        record = F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})
        lines = file_lookup.join(self._lines(), "inner", spread_by="_line")
        return lines.select("*", F.inline(F.array(record))).drop("_line")

    def _lines(self) -> DataFrame:
        """Return each data ``_line`` with its source ``_file``.

        Only the CSV reader can skip the header of a file read in splits. Using a line break as the
        separator and quote keeps lines intact. The reader treats the first line with a visible character
        as the header, so when the actual header has none, the skipped data line is restored.
        """
        lines = _recursive_reader(self._spark).csv(
            self._path, "_line string", header=True, sep="\r", quote="\r", escape="\r"
        )
        skipped_lines = self._headers.filter(F.isnotnull("_mistaken")).select(
            "_file", "_mistaken"
        )
        return lines.selectExpr("_metadata.file_path AS _file", "_line").union(
            skipped_lines
        )

    def _log_refused(self, checks: DataFrame) -> None:
        for export in checks.filter(~F.col("passed")).drop("passed").toLocalIterator():
            log.warning("Refused an export at %s: %s", self._path, export.asDict())


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _normalize_header(title: Column) -> Column:
    """Convert a header title to its snake_case column name, dropping parenthesized text and applying overrides."""
    normalized_title = F.lower(F.trim(F.regexp_replace(title, r"\(.*\)", "")))
    return F.coalesce(
        decode(normalized_title, COLUMN_NAME_OVERRIDES),
        F.translate(normalized_title, " ", "_"),
    )


def _names_literal(names: Sequence[str]) -> Column:
    return F.lit(list(names))


def _missing_columns(names: Sequence[str]) -> Column:
    return F.array_except(_names_literal(names), "header")


def _has_all_columns(names: Sequence[str]) -> Column:
    return F.size(_missing_columns(names)) == 0


def _header_equals(names: Sequence[str]) -> Column:
    return F.col("header") == _names_literal(names)


def _type_rank(value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the value."""
    long_value = keep_matching(value, INTEGER_PATTERN).try_cast("long")
    type_checks = (
        long_value.between(-(2**31), 2**31 - 1),
        long_value.isNotNull(),
        is_full_match(value, DECIMAL_PATTERN),
        value.isNotNull(),
    )
    return first_matching_label(dict(enumerate(type_checks)))


def _type_name(rank: Column) -> Column:
    return F.coalesce(F.get(_names_literal(INFERRED_TYPES), rank), F.lit("string"))
