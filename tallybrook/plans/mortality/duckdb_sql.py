"""DuckDB SQL equivalents of the mortality queries, run against a ``mortality`` view."""

from tallybrook.plans.duckdb_fragments import (
    parse_double_sql,
    linear_regression_sql,
    bisecting_kmeans_sql,
)

TYPED_RECORDS = f"""
SELECT row_id, country, year, sex, age,
       {parse_double_sql("suicides_no")} AS suicides_no, {parse_double_sql("population")} AS population
FROM mortality
"""

COMPLETE_RECORDS = f"SELECT * FROM ({TYPED_RECORDS}) WHERE COLUMNS(*) IS NOT NULL"

RECORD_COUNT = "SELECT count(*) AS total FROM mortality"

RECORDS_BY_SEX = "SELECT * FROM mortality WHERE sex = 'female'"

RECORDS_BY_COHORT = "SELECT * FROM mortality WHERE sex = 'male' AND age = '75+ years'"

PEAK_RECORD = f"{TYPED_RECORDS} ORDER BY suicides_no DESC NULLS LAST, row_id LIMIT 1"

COHORT_BY_CASES = f"""
SELECT row_number() OVER (ORDER BY suicides_no, row_id) AS position, *
FROM ({TYPED_RECORDS})
WHERE sex = 'female' AND age = '15-24 years' AND year = '2010' AND suicides_no IS NOT NULL
"""

COUNTRY_TOTAL = f"""
SELECT country, sum(suicides_no) AS sum_cases
FROM ({TYPED_RECORDS})
WHERE country = 'Russian Federation' AND suicides_no IS NOT NULL
GROUP BY country
"""

YEAR_FRACTION = f"""
SELECT year, sum(suicides_no) AS sum_cases, sum(population) AS sum_pop,
       sum_cases / nullif(sum_pop, 0) AS percentage
FROM ({TYPED_RECORDS})
WHERE year = '2009' AND suicides_no IS NOT NULL
GROUP BY year
"""

COUNTRY_FRACTION = f"""
SELECT country, sum(suicides_no) AS sum_cases, sum(population) AS sum_pop,
       sum_cases / nullif(sum_pop, 0) AS percentage
FROM ({TYPED_RECORDS})
WHERE suicides_no IS NOT NULL AND population IS NOT NULL
GROUP BY country
"""

COUNTRY_YEAR_TOTALS = f"""
SELECT row_number() OVER (ORDER BY country, year) AS position, country, year,
       sum(suicides_no) AS suicides_no, sum(population) AS population
FROM ({COMPLETE_RECORDS})
GROUP BY country, year
"""

RATE_BY_NULL_POLICY = " UNION ALL ".join(
    f"""
    SELECT year, '{policy}' AS policy, count(*) FILTER ({predicate}) AS row_count,
           sum(suicides_no) FILTER ({predicate}) AS sum_cases,
           sum(population) FILTER ({predicate}) AS sum_pop,
           sum_cases / nullif(sum_pop, 0) AS fraction
    FROM ({TYPED_RECORDS})
    GROUP BY year
    """
    for policy, predicate in {
        "all_rows": "true",
        "cases_known": "suicides_no IS NOT NULL",
        "both_known": "suicides_no IS NOT NULL AND population IS NOT NULL",
    }.items()
)

CAST_AUDIT = f"""
SELECT country, count(*) AS row_count,
       count(*) FILTER (suicides_no IS NULL) AS cases_missing,
       count(suicides_no) FILTER (cases IS NULL) AS cases_unreadable,
       count(*) FILTER (population IS NULL) AS population_missing,
       count(population) FILTER (people IS NULL) AS population_unreadable,
       count(country || year || sex || age || cases || people) AS complete_rows
FROM (SELECT *, {parse_double_sql("suicides_no")} AS cases, {parse_double_sql("population")} AS people FROM mortality)
GROUP BY country
"""

FEATURE_VECTORS = f"""
SELECT row_id, [population] AS features, suicides_no AS label FROM ({COMPLETE_RECORDS})
"""

TOTALS_REGRESSION = linear_regression_sql(
    f"SELECT country, year, population, suicides_no FROM ({COUNTRY_YEAR_TOTALS})",
    "population",
    "suicides_no",
)

POPULATION_CLUSTERS = bisecting_kmeans_sql(
    f"SELECT population AS x FROM ({COMPLETE_RECORDS})"
)

CASES_REGRESSION = f"""
WITH samples AS MATERIALIZED (SELECT population AS x, suicides_no AS y FROM ({COMPLETE_RECORDS})),
line AS (
    SELECT count(*) AS row_count, if(min(x) = max(x), 0, regr_slope(y, x)) AS weight,
           avg(y) - weight * avg(x) AS intercept
    FROM samples
)
SELECT *, (SELECT sqrt(avg((intercept + weight * x - y) ** 2)) FROM samples) AS rmse FROM line
"""
