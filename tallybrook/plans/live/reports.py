"""Live reports over the feed of mortality messages.

They take decoded :func:`records`. Strings are compared exactly, so null and empty countries form
separate groups. No report has a watermark, so late messages are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, nullif, to_date

from tallybrook.functions.numbers import decimal_number
from tallybrook.ml.linear import fit_streaming_regression
from tallybrook.operators.aggregates import add_up, count_rows, sum_by
from tallybrook.operators.filters import where_equal
from tallybrook.operators.json_messages import decode_messages
from tallybrook.plans.mortality.measures import (
    CASES,
    FIELDS,
    POPULATION,
    filter_complete_records,
    sum_measures,
    cast_measures,
    with_percentage,
)
from tallybrook.plans.mortality.reports import by_cohort, by_sex
from tallybrook.streaming.history import DailyHistory
from tallybrook.streaming.reports import (
    IncrementalAggregateReport,
    AppendReport,
    OverwriteReport,
    UpsertReport,
    unchanged,
)


def records(messages: DataFrame) -> DataFrame:
    """Decode messages into ``message_id`` and six string fields, which are null if unreadable."""
    return decode_messages(messages, FIELDS).select("message_id", *FIELDS)


def dated_records(messages: DataFrame) -> DataFrame:
    """Decode each message's country and measures, and add the ``day`` it was received."""
    day = to_date("received_at").alias("day")
    return decode_messages(messages, FIELDS).select(day, "country", CASES, POPULATION)


def rows_per_country(rows: DataFrame) -> DataFrame:
    """Count messages (not cases) per country."""
    return rows.groupBy("country").count()


def country_max(rows: DataFrame) -> DataFrame:
    """Return each country's maximum case count, both numeric and lexicographic ('9' > '100')."""
    return rows.groupBy("country").agg(
        F.max(decimal_number(col(CASES))).alias("max_no_cases"),
        F.max(CASES).alias("max_as_text"),
    )


def cohort_min(
    rows: DataFrame, sex: str = "female", age: str = "15-24 years"
) -> DataFrame:
    """Return a cohort's minimum case count, both numeric and lexicographic ('' sorts first)."""
    min_cases = F.min(decimal_number(col(CASES))).alias("min_no_cases")
    cohort_df = by_cohort(rows, sex, age)
    return cohort_df.groupBy("sex", "age").agg(
        min_cases, F.min(CASES).alias("min_as_text")
    )


def country_total(rows: DataFrame, country: str = "Russian Federation") -> DataFrame:
    """Sum one country's cases; the sum is null if it has messages but no valid case counts."""
    country_df = cast_measures(where_equal(rows, country=country), [CASES])
    return sum_by(country_df, ["country"], sum_cases=CASES)


def year_percentage(rows: DataFrame, year: str = "2009") -> DataFrame:
    """Compute a year's cases as a percentage of population; each sum skips nulls independently."""
    return with_percentage(sum_measures(where_equal(rows, year=year), "year"))


def country_percentage(rows: DataFrame) -> DataFrame:
    """Compute each country's cases as a percentage of its population, over all years."""
    return with_percentage(sum_measures(rows, "country"))


# Every parameter of these reports is a string equality filter; stream_named_report relies on this.
LIVE_REPORTS = {
    "rows_per_country": UpsertReport(rows_per_country, ["country"]),
    "total": UpsertReport(count_rows),
    "by_sex": AppendReport(by_sex),
    "by_cohort": AppendReport(by_cohort),
    "country_max": UpsertReport(country_max, ["country"]),
    "cohort_min": UpsertReport(cohort_min, ["sex", "age"]),
    "country_total": UpsertReport(country_total, ["country"]),
    "year_percentage": UpsertReport(year_percentage, ["year"]),
    "country_percentage": UpsertReport(country_percentage, ["country"]),
}


def daily_sums(dated: DataFrame) -> DataFrame:
    """Sum the cases and population of :func:`dated_records` by day and country."""
    return sum_by(
        cast_measures(dated), ["day", "country"], sum_cases=CASES, sum_pop=POPULATION
    )


def percentage_by_day(sums: DataFrame) -> DataFrame:
    """Compute each country's cumulative end-of-day percentage from :func:`daily_sums`."""
    cumulative_window = Window.partitionBy("country").orderBy("day")
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in ("sum_cases", "sum_pop")
    }
    return with_percentage(sums.withColumns(running_totals))


def counted_percentage(rows: DataFrame, count_name: str = "row_count") -> DataFrame:
    """Compute :func:`country_percentage` with a row count per country."""
    sums = {count_name: lit(1), "sum_cases": CASES, "sum_pop": POPULATION}
    return with_percentage(sum_by(cast_measures(rows), ["country"], **sums))


def blended_percentage(rows: DataFrame) -> DataFrame:
    """Compute :func:`counted_percentage` consistently for stored records and messages.

    A blank country is null in a table and an empty string in a message; both are treated as null.
    """
    return counted_percentage(rows.withColumn("country", nullif("country", lit(""))))


def merge_percentages(subtotals: DataFrame) -> DataFrame:
    """Merge partial :func:`counted_percentage` results by country and recompute the percentage."""
    return with_percentage(add_up(subtotals.drop("percentage"), ["country"]))


def first_sightings(rows: DataFrame) -> DataFrame:
    """Deduplicate in update mode, emitting each record only in the first batch that contains it.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a record to one task. Grouping
    pre-aggregates duplicates before the shuffle. ``current_timestamp`` is fixed per micro-batch,
    even on replay, so a record is new exactly when its minimum and maximum batch times are equal.
    """
    flagged_df = (
        rows.withColumn("batch_time", current_timestamp())
        .groupBy(*FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return flagged_df.filter("is_new").drop("is_new")


def cases_line(rows: DataFrame) -> DataFrame:
    """Fit a linear regression of cases on population over messages with all six fields set."""
    normalized_df = rows.replace("", None, list(FIELDS))
    return fit_streaming_regression(
        filter_complete_records(normalized_df), POPULATION, CASES
    )


PERCENTAGE_HISTORY = DailyHistory(
    dated_records,
    subtotals=daily_sums,
    combine=partial(add_up, keys=["day", "country"]),
    entries=percentage_by_day,
    keys=["country"],
)
BLENDED_PERCENTAGE = IncrementalAggregateReport(
    unchanged, subtotals=blended_percentage, combine=merge_percentages
)
DEDUPLICATED_PERCENTAGE = IncrementalAggregateReport(
    first_sightings,
    subtotals=partial(counted_percentage, count_name="record_count"),
    combine=merge_percentages,
    large_state=True,
)
RUNNING_REGRESSION = OverwriteReport(cases_line)
