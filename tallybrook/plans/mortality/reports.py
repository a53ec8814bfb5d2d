"""Batch reports over mortality records. Strings are compared exactly and duplicates are kept."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from tallybrook.operators.aggregates import count_rows, sum_by
from tallybrook.operators.cleaning import drop_missing
from tallybrook.operators.filters import where_equal
from tallybrook.operators.ranking import top_k, with_row_number
from tallybrook.plans.mortality.measures import (
    CASES,
    FIELDS,
    NULL_POLICIES,
    POPULATION,
    filter_complete_records,
    sum_measures,
    with_fraction,
    cast_measures,
)
from tallybrook.report import Report


def by_sex(records: DataFrame, sex: str = "female") -> DataFrame:
    """Filter records by sex."""
    return where_equal(records, sex=sex)


def by_cohort(
    records: DataFrame, sex: str = "male", age: str = "75+ years"
) -> DataFrame:
    """Filter records by sex and age band."""
    return where_equal(records, sex=sex, age=age)


def peak_row(records: DataFrame) -> DataFrame:
    """Return the record with the highest numeric case count; nulls sort last."""
    return top_k(cast_measures(records), [desc_nulls_last(CASES)], 1)


def cohort_ascending(
    records: DataFrame,
    sex: str = "female",
    age: str = "15-24 years",
    year: str = "2010",
) -> DataFrame:
    """Rank a cohort's records for one year by ascending case count, excluding null counts."""
    cohort_df = cast_measures(where_equal(records, sex=sex, age=age, year=year))
    tiebreakers = [
        name for name in cohort_df.columns if name not in ("sex", "age", "year", CASES)
    ]
    valid_df = drop_missing(cohort_df, [CASES])
    return with_row_number(
        valid_df, [CASES, *tiebreakers], repeats="row_id" not in tiebreakers
    )


def country_total(records: DataFrame, country: str = "Russian Federation") -> DataFrame:
    """Sum one country's non-null case counts over all years; return no rows if it has none."""
    country_df = cast_measures(where_equal(records, country=country), [CASES])
    return sum_by(drop_missing(country_df, [CASES]), ["country"], sum_cases=CASES)


def year_fraction(records: DataFrame, year: str = "2009") -> DataFrame:
    """Divide one year's cases by its population, using records with a non-null case count.

    The column is called ``percentage`` as in the live reports, but here it is a plain fraction.
    """
    sums = sum_measures(where_equal(records, year=year), "year", "cases_known")
    return with_fraction(sums, "percentage")


def country_fraction(records: DataFrame) -> DataFrame:
    """Divide each country's cases by its population, using records with both measures non-null.

    The column is called ``percentage`` as in the live reports, but here it is a plain fraction.
    """
    return with_fraction(sum_measures(records, "country", "both_known"), "percentage")


BATCH_REPORTS = {
    "total": Report(count_rows),
    "by_sex": Report(by_sex),
    "by_cohort": Report(by_cohort),
    "peak_row": Report(peak_row),
    "cohort_ascending": Report(cohort_ascending),
    "country_total": Report(country_total),
    "year_fraction": Report(year_fraction),
    "country_fraction": Report(country_fraction),
}


def country_year_totals(records: DataFrame) -> DataFrame:
    """Sum both measures of the complete records by country and year."""
    sums = {CASES: CASES, POPULATION: POPULATION}
    return sum_by(filter_complete_records(records), ["country", "year"], **sums)


def rate_by_null_policy(records: DataFrame) -> DataFrame:
    """Compute each year's fraction under every null policy, to compare their effect on the rate."""

    def build_policy_aggregates(policy: str) -> Column:
        predicate = _all_not_null(NULL_POLICIES[policy])
        return struct(
            lit(policy).alias("policy"),
            count_if(predicate).alias("row_count"),
            F.sum(when(predicate, col(CASES))).alias("sum_cases"),
            F.sum(when(predicate, col(POPULATION))).alias("sum_pop"),
        )

    policies = array(*map(build_policy_aggregates, NULL_POLICIES)).alias("policies")
    yearly_df = cast_measures(records).groupBy("year").agg(policies)
    return with_fraction(yearly_df.select("year", inline("policies")), "fraction")


def cast_audit(records: DataFrame) -> DataFrame:
    """Count missing measures, failed numeric casts and complete records per country."""
    measures = {"cases": CASES, "population": POPULATION}
    non_null_flags = {
        f"{label}_filled": col(name).isNotNull() for label, name in measures.items()
    }
    counts = [count("*").alias("row_count")]
    for label, name in measures.items():
        raw_non_null_count = count_if(f"{label}_filled")
        counts.append((count("*") - raw_non_null_count).alias(f"{label}_missing"))
        counts.append((raw_non_null_count - count(name)).alias(f"{label}_unreadable"))
    counts.append(count_if(_all_not_null(FIELDS)).alias("complete_rows"))
    return (
        cast_measures(records.withColumns(non_null_flags))
        .groupBy("country")
        .agg(*counts)
    )


def _all_not_null(columns: tuple[str, ...]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))
