"""Row locators: the Parquet file path and row index used to look up a source row."""

import posixpath
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybrook.llm.core.steps import create_step_folder, store
from tallybrook.session import run_concurrently
from tallybrook.sources.csv_folders import literal_path

# About 30 MB when broadcast; covers 32 million rows even if every row is requested.
MASKS_PER_SCAN = 500_000
MAX_CONCURRENT_SCANS = 8


def row_locator(scan: DataFrame) -> Column:
    """Return a struct of ``file`` path and ``row`` index for each row of a direct Parquet scan."""
    metadata = scan.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def fetch_rows(
    locators: DataFrame, schema: StructType, masks_per_scan: int = MASKS_PER_SCAN
) -> DataFrame:
    """Fetch each row referenced by the ``locator`` column once, without shuffling row data.

    Requested rows are encoded as bitmasks covering 64 rows each. Only files with a mask are read,
    grouped into scans that keep the number of broadcast masks within ``masks_per_scan``. A single
    scan underutilizes a large cluster, so up to ``MAX_CONCURRENT_SCANS`` run concurrently.
    """
    spark = locators.sparkSession
    file = col("locator.file")
    block = shiftright("locator.row", 6).alias("block")
    row_bit = expr("shiftleft(1L, CAST(locator.row % 64 AS int))")
    masks = store(locators.groupBy(file, block).agg(bit_or(row_bit).alias("mask")))
    output_path = create_step_folder(spark)

    def run_scan(scan_index: int, files: list[str]) -> None:
        scan_masks = masks.filter(col("file").between(files[0], files[-1]))
        scan_masks = scan_masks.withColumn("file", xxhash64("file"))
        scan = spark.read.schema(schema).parquet(*map(literal_path, files))
        matched_rows = (
            scan.select(
                struct("*").alias("content"), row_locator(scan).alias("locator")
            )
            .select("*", xxhash64(file).alias("file"), block)
            .join(broadcast(scan_masks), ["file", "block"])
            .filter(col("mask").bitwiseAND(row_bit) != 0)
        )
        matched_rows.select("content.*").write.parquet(
            posixpath.join(output_path, str(scan_index))
        )

    scans = _plan_scans(sorted(masks.groupBy("file").count().collect()), masks_per_scan)
    run_concurrently(
        spark,
        (partial(run_scan, *scan) for scan in enumerate(scans)),
        MAX_CONCURRENT_SCANS,
    )
    return spark.read.schema(schema).parquet(output_path, recursiveFileLookup=True)


def _plan_scans(
    mask_counts: Iterable[tuple[str, int]], max_masks: int
) -> Iterator[list[str]]:
    files, total = [], 0
    for file, count in mask_counts:
        if files and total + count > max_masks:
            yield files
            files, total = [], 0
        files.append(file)
        total += count
    if files:
        yield files
