"""The two measures of a mortality record, cases and population, and the rates derived from them.

Records store the measures as strings. Any value that is not a finite decimal number parses to null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybrook.functions.numbers import ratio
from tallybrook.operators.aggregates import sum_by
from tallybrook.operators.cleaning import drop_missing, parse_columns
from tallybrook.sources import schemas

FIELDS = tuple(schemas.MORTALITY)
CASES = "suicides_no"
POPULATION = "population"
MEASURES = (CASES, POPULATION)

# Maps each null policy to the measures that must be non-null for a record to count toward a rate.
NULL_POLICIES = {"all_rows": (), "cases_known": (CASES,), "both_known": MEASURES}


def cast_measures(records: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast the ``measures`` columns to double."""
    return parse_columns(records, dict.fromkeys(measures, "double"))


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Cast both measures to double and drop records missing any of the six fields."""
    return drop_missing(cast_measures(records), FIELDS)


def sum_measures(records: DataFrame, key: str, policy: str = "all_rows") -> DataFrame:
    """Compute ``sum_cases`` and ``sum_pop`` per ``key`` over records that satisfy ``policy``."""
    valid_df = drop_missing(cast_measures(records), NULL_POLICIES[policy])
    return sum_by(valid_df, [key], sum_cases=CASES, sum_pop=POPULATION)


def with_fraction(sums: DataFrame, output_col: str) -> DataFrame:
    """Add ``sum_cases / sum_pop`` as an unrounded fraction in ``output_col``."""
    return sums.withColumn(output_col, ratio(col("sum_cases"), col("sum_pop")))


def with_percentage(sums: DataFrame) -> DataFrame:
    """Add ``sum_cases`` as a ``percentage`` of ``sum_pop``, rounded to one decimal place."""
    percentage = ratio(col("sum_cases"), col("sum_pop"), scale=100, digits=1)
    return sums.withColumn("percentage", percentage)
