"""Batch and streaming readers for folders of CSV files.

Every file starts with a header. Blank lines are skipped and each remaining line is a record with
RFC 4180 quoting. Fields map to columns by position and are not trimmed; empty or missing fields
become null and extra ones are ignored. Records never span lines, so Spark can split large files.

Spark's CSV reader is used only to skip headers and blank lines. Lines are split with column
expressions, because the reader fails the whole job if a single line exceeds its column limit.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, transform

from tallybrook.functions.literals import literal_table
from tallybrook.functions.text import split_csv_line, csv_value
from tallybrook.functions.times import to_utc_time
from tallybrook.operators.cleaning import (
    with_columns_no_pushdown,
    normalize_name,
    parse_columns,
)
from tallybrook.operators.profiling import profile_text
from tallybrook.sources import schemas
from tallybrook.sources.tables import file_stream_options
from tallybrook.storage.files import iter_input_files
from tallybrook.storage.workspace import temporary_table

_PROFILE_COLUMNS = (
    "position int, column_name string, data_type string, null_count bigint"
)

# Lines never contain newline characters, so using them as separator and quote yields one raw field.
_WHOLE_LINE_OPTIONS = {"schema": "line string", "sep": "\n", "quote": "\r"}


@dataclass(frozen=True)
class ParsedCsv:
    """A folder's ``records`` as strings and their ``profile``, from a single scan of the files."""

    records: DataFrame
    profile: DataFrame


@dataclass(frozen=True)
class CsvFolder:
    """Reader for CSV files under ``path``. ``files_per_batch`` limits the files per micro-batch."""

    spark: SparkSession
    path: str
    separator: str = ","
    files_per_batch: int | None = None

    def read_text(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read all records as string columns, named by ``names`` or, by default, the header."""
        names = self.column_names() if names is None else names
        return self._with_cells(self._lines()).select(*_extract_columns(names))

    def read(self, schema: schemas.Columns) -> DataFrame:
        """Read all records with ``schema``. Values that cannot be parsed become null."""
        return parse_columns(self.read_text(schema), schema)

    def read_inferred(self) -> DataFrame:
        """Read all records using the header's names and the types inferred by :meth:`profile`."""
        data_types = [row["data_type"] for row in sorted(self.profile().collect())]
        return self.read(dict(zip(self.column_names(), data_types, strict=True)))

    def stream(self, schema: schemas.Columns) -> DataFrame:
        """Stream records as in :meth:`read`, adding the file modification time as ``landed_at``."""
        reader = self.spark.readStream.options(
            **file_stream_options(self.files_per_batch)
        )
        lines_df = reader.csv(self.path, header=True, **_WHOLE_LINE_OPTIONS)
        timestamped_df = lines_df.withColumn(
            "landed_at", to_utc_time(col("_metadata.file_modification_time"))
        )
        raw_df = self._with_cells(timestamped_df).select(
            *_extract_columns(schema), "landed_at"
        )
        return parse_columns(raw_df, schema)

    def read_with_lines(self, names: Iterable[str]) -> DataFrame:
        """Read records as in :meth:`read_text`, adding ``file``, raw ``line`` and ``cell_count``."""
        lines_df = self._lines().withColumn("file", col("_metadata.file_path"))
        cell_count = size("cells").alias("cell_count")
        return self._with_cells(lines_df).select(
            "file", "line", cell_count, *_extract_columns(names)
        )

    @contextmanager
    def parsed_once(self, names: Sequence[str]) -> Iterator[ParsedCsv]:
        """Yield string records and their profile, backed by a Parquet copy removed on exit."""
        header = self.header()
        with temporary_table(
            self._numbered_cells(max(len(header), len(names)))
        ) as raw_df:
            records_df = raw_df.select(raw_df.columns[: len(names)]).toDF(*names)
            yield ParsedCsv(records_df, _profile_cells(raw_df, header))

    def header(self) -> list[str | None]:
        """Return the first header found, checking files in path order. Empty fields are None."""
        for file_uri in iter_input_files(self._lines()):
            lines_df = self.spark.read.csv(
                literal_path(file_uri), **_WHOLE_LINE_OPTIONS
            )
            if (
                header_row := self._with_cells(lines_df)
                .select(transform("cells", csv_value))
                .first()
            ):
                return header_row[0]
        return []

    def column_names(self) -> list[str]:
        """Return normalised header names, suffixing empty or duplicate ones with their position."""
        names = [normalize_name(field or "") for field in self.header()]
        if not names:
            raise FileNotFoundError(f"no CSV file with a header under {self.path}")
        name_counts = Counter(name.lower() for name in names)
        return [
            name if name and name_counts[name.lower()] == 1 else f"{name}_{position}"
            for position, name in enumerate(names, start=1)
        ]

    def profile(self) -> DataFrame:
        """Return ``position``, ``column_name``, ``data_type`` and ``null_count`` per header field.

        Spaces in names become underscores. Types are inferred from all records, not a sample.
        """
        header = self.header()
        return _profile_cells(self._numbered_cells(len(header)), header)

    def _lines(self) -> DataFrame:
        return self.spark.read.csv(
            self.path, header=True, recursiveFileLookup=True, **_WHOLE_LINE_OPTIONS
        )

    def _with_cells(self, lines_df: DataFrame) -> DataFrame:
        return with_columns_no_pushdown(
            lines_df, {"cells": split_csv_line(col("line"), self.separator)}
        )

    def _numbered_cells(self, num_columns: int) -> DataFrame:
        return self.read_text(f"cell_{index}" for index in range(num_columns))


def _extract_columns(names: Iterable[str]) -> list[Column]:
    return [
        csv_value(get("cells", index)).alias(name) for index, name in enumerate(names)
    ]


def _profile_cells(raw_df: DataFrame, header: Sequence[str | None]) -> DataFrame:
    if not header:
        return literal_table(raw_df.sparkSession, [], _PROFILE_COLUMNS)
    names = [field and normalize_name(field) for field in header]
    return profile_text(raw_df.select(raw_df.columns[: len(names)]), names)


def literal_path(uri: str) -> str:
    """Decode ``uri`` and escape glob characters so that Spark reads exactly that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
