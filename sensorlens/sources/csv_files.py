"""Parse CSV files into string columns, resolved by name from each file's own header.

Spark's CSV reader resolves columns by position and assumes all files share one header, but producers
reorder, add and misspell columns. This module instead splits files into lines and extracts each field
by its position in that file's header.

A leading byte order mark is ignored, lines end with LF or CRLF, and empty lines are skipped. Whitespace
is not trimmed. Empty fields and missing trailing fields are null. For duplicate header names, the first
occurrence is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.parsing import (
    split_csv_line,
    csv_unquote,
    parse_number,
    parse_time,
)
from sensorlens.session import materialize
from sensorlens.sources.text_files import read_numbered_lines, strip_byte_order_mark

_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files: ``headers`` (file ID, ``header`` names) and ``lines`` (file ID, ``line_no``, string fields)."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_column(
        cls, df: DataFrame, id_col: str, content_col: str, columns: Sequence[str]
    ) -> "CsvFiles":
        """Parse a DataFrame with one whole CSV file per row. Null content yields an empty header and no lines."""
        content = strip_byte_order_mark(F.coalesce(content_col, F.lit("")))
        first_line = F.nullif(
            F.regexp_extract(content, _FIRST_LINE_PATTERN, 1), F.lit("")
        )
        all_lines = F.array_remove(F.split(content, r"\r?\n"), "")
        files_df = df.select(
            id_col, _parse_header(first_line).alias("header"), all_lines.alias("_lines")
        )
        lines_df = files_df.select(
            id_col,
            *_column_indices(columns),
            F.posexplode_outer("_lines").alias("line_no", "_line"),
        )
        return cls(
            files_df.select(id_col, "header"),
            _extract_columns(lines_df.where("line_no > 0"), id_col, columns),
        )

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "CsvFiles":
        """Parse a file or folder of files, with ``file`` as the ID column. Large files are split across tasks."""
        lines_df = read_numbered_lines(spark, path).withColumnRenamed("line", "_line")
        headers_df = materialize(
            lines_df.where("line_no = 0").select(
                "file", _parse_header(F.col("_line")).alias("header")
            )
        )
        indexed_df = lines_df.where("line_no > 0").join(
            headers_df.select("file", *_column_indices(columns)), "file"
        )
        return cls(headers_df, _extract_columns(indexed_df, "file", columns))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "CsvFiles":
        return CsvFiles(func(self.headers), func(self.lines))


def typed_readings(lines_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the ``timestamp`` and ``value`` columns of raw readings. NaN and non-numeric values become null."""
    timestamp = parse_time(F.col("timestamp"), time_formats)
    return lines_df.withColumns(
        {"timestamp": timestamp, "value": parse_number(F.col("value"))}
    )


def parse_labels(lines_df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the ``timestamp`` and ``is_anomaly`` columns of raw labels. Labels other than 0 and 1 become null."""
    label = F.col("is_anomaly")
    parsed_cols = {
        "timestamp": parse_time(F.col("timestamp"), time_formats),
        "is_anomaly": parse_number(label),
    }
    return lines_df.withColumns(parsed_cols).withColumn(
        "is_anomaly", F.when(label == 0, 0).when(label == 1, 1)
    )


def _parse_header(line: Column) -> Column:
    return F.coalesce(
        F.transform(split_csv_line(line), csv_unquote), F.array().cast("array<string>")
    )


def _column_indices(columns: Sequence[str]) -> list[Column]:
    """Return each column's zero-based index in the header, or -1 if it is missing, which yields a null field."""
    return [
        (F.array_position("header", name) - 1).cast("int").alias(f"_place_{name}")
        for name in columns
    ]


def _extract_columns(
    lines_df: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    fields = {name: F.get("_fields", f"_place_{name}") for name in columns}
    return (
        lines_df.withColumn("_fields", split_csv_line(F.col("_line")))
        .withColumns(fields)
        .select(
            id_col,
            "line_no",
            *(csv_unquote(F.col(name)).alias(name) for name in columns),
        )
    )
