"""Dataset-agnostic CSV jobs for schema inference, validation and ingestion."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from tallybrook.functions.text import column
from tallybrook.operators.cleaning import parse_columns
from tallybrook.operators.screening import VERDICT, QuarantineSplitter, ValidationResult
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.storage.tables import ResultTable
from tallybrook.streaming.reports import AppendReport, unchanged
from tallybrook.streaming.runner import run_report


def infer_schemas(sources: Mapping[str, CsvFolder]) -> DataFrame:
    """Return the position, name and inferred type of every column, labelled by ``source``."""
    profiles = (
        source.profile().select(
            lit(name).alias("source"), "position", "column_name", "data_type"
        )
        for name, source in sources.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def ingest(
    source: CsvFolder,
    schema: schemas.Columns,
    output_path: str,
    every: str | None = None,
) -> DataFrame:
    """Parse new files with ``schema`` and append their records to ``output_path`` exactly once.

    Each record includes its file's arrival time as ``landed_at``.
    """
    return run_report(
        source.stream(schema), AppendReport(unchanged), output_path, every
    )


def validate_records(
    source: CsvFolder, schema: schemas.Columns, output_path: str
) -> ValidationResult:
    """Write valid records as typed rows and quarantine the rest with their file, line and reason.

    A record is quarantined if parsing it with ``schema`` would silently lose data. The reason is
    'too_few_cells', 'too_many_cells' or 'bad_number'. For 'bad_number', ``bad_column`` names the
    first column that failed to parse.
    """
    numeric_cols = [name for name, data_type in schema.items() if data_type != "string"]
    non_null_flags = array(*(column(name).isNotNull() for name in numeric_cols))
    typed_df = parse_columns(
        source.read_with_lines(schema).withColumn("_filled", non_null_flags), schema
    )
    parse_failures = (
        when(col("_filled")[index] & column(name).isNull(), name)
        for index, name in enumerate(numeric_cols)
    )
    field_count_diff = col("cell_count") - len(schema)
    bad_column = when(
        field_count_diff == 0, coalesce(*parse_failures, lit(None).cast("string"))
    )
    reason = (
        when(field_count_diff < 0, "too_few_cells")
        .when(field_count_diff > 0, "too_many_cells")
        .when(bad_column.isNotNull(), "bad_number")
    )
    splitter = QuarantineSplitter(
        list(schema), ["file", "line", "reason", "bad_column"]
    )
    tagged_df = splitter.mark(
        typed_df.withColumns({"reason": reason, "bad_column": bad_column})
    )
    return splitter.separate(
        ResultTable(source.spark, output_path).replace(tagged_df, [VERDICT])
    )
