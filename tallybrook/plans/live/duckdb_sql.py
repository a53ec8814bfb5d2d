"""DuckDB reference queries for the live reports' final results, using feed and table views."""

from tallybrook.plans.duckdb_fragments import parse_double_sql
from tallybrook.plans.mortality.duckdb_sql import COMPLETE_RECORDS, TYPED_RECORDS

_MESSAGES = f"""(
    SELECT *, {parse_double_sql("suicides_no")} AS cases, {parse_double_sql("population")} AS people
    FROM (
        SELECT *, body ->> 'country' AS country, body ->> 'year' AS year, body ->> 'sex' AS sex,
               body ->> 'age' AS age, body ->> 'suicides_no' AS suicides_no,
               body ->> 'population' AS population
        FROM (
            SELECT *, if(json_valid(text) AND regexp_matches(text, '^\\s*[{{]'), text, NULL) AS body
            FROM (SELECT *, try(decode(value)) AS text FROM mortality_messages)
        )
    )
)"""

RATE_COLUMNS = """
sum(cases) AS sum_cases, sum(people) AS sum_pop,
round(1000 * sum_cases / nullif(sum_pop, 0)) / 10 AS percentage
"""

DECODED_MESSAGES = f"""
SELECT message_id, country, year, sex, age, suicides_no, population FROM {_MESSAGES}
"""

MESSAGE_COUNT = "SELECT count(*) AS total FROM mortality_messages"

MESSAGES_PER_COUNTRY = (
    f"SELECT country, count(*) AS count FROM {_MESSAGES} GROUP BY country"
)

MESSAGES_BY_SEX = f"{DECODED_MESSAGES} WHERE sex = 'female'"

MESSAGES_BY_COHORT = f"{DECODED_MESSAGES} WHERE sex = 'male' AND age = '75+ years'"

COUNTRY_MAX = f"""
SELECT country, max(cases) AS max_no_cases, max(suicides_no) AS max_as_text
FROM {_MESSAGES} GROUP BY country
"""

COHORT_MIN = f"""
SELECT sex, age, min(cases) AS min_no_cases, min(suicides_no) AS min_as_text
FROM {_MESSAGES} WHERE sex = 'female' AND age = '15-24 years' GROUP BY sex, age
"""

COUNTRY_TOTAL = f"""
SELECT country, sum(cases) AS sum_cases
FROM {_MESSAGES} WHERE country = 'Russian Federation' GROUP BY country
"""

YEAR_PERCENTAGE = (
    f"SELECT year, {RATE_COLUMNS} FROM {_MESSAGES} WHERE year = '2009' GROUP BY year"
)

COUNTRY_PERCENTAGE = f"SELECT country, {RATE_COLUMNS} FROM {_MESSAGES} GROUP BY country"

DEDUPLICATED_PERCENTAGE = f"""
SELECT country, count(*) AS record_count, {RATE_COLUMNS}
FROM (
    SELECT DISTINCT country, year, sex, age, suicides_no, population, cases, people
    FROM {_MESSAGES}
)
GROUP BY country
"""

RUNNING_REGRESSION = f"""
SELECT count(*) AS row_count,
       if(min(people) < max(people), regr_slope(cases, people), NULL) AS slope,
       avg(cases) - slope * avg(people) AS intercept,
       sqrt(abs(var_pop(cases) - slope * slope * var_pop(people))) AS rmse
FROM {_MESSAGES}
WHERE country <> '' AND year <> '' AND sex <> '' AND age <> '' AND cases + people IS NOT NULL
"""

REPORT_SUMMARY = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, {metric}::DOUBLE AS figure FROM ({query})"
    for report, metric, query in [
        ("total", "max(total)", MESSAGE_COUNT),
        ("by_sex", f"sum({parse_double_sql('suicides_no')})", MESSAGES_BY_SEX),
        ("by_cohort", f"sum({parse_double_sql('suicides_no')})", MESSAGES_BY_COHORT),
        ("cohort_min", "min(min_no_cases)", COHORT_MIN),
        ("country_total", "max(sum_cases)", COUNTRY_TOTAL),
        ("year_percentage", "max(percentage)", YEAR_PERCENTAGE),
        ("rows_per_country", "max(count)", MESSAGES_PER_COUNTRY),
        ("country_max", "max(max_no_cases)", COUNTRY_MAX),
        ("country_percentage", "max(percentage)", COUNTRY_PERCENTAGE),
    ]
)

DEAD_LETTERS = f"""
SELECT message_id, shard, shard_offset,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN (country || year || sex || age || suicides_no || population) IS NULL
                THEN 'missing_field'
            WHEN (suicides_no <> '' AND cases IS NULL) OR (population <> '' AND people IS NULL)
                THEN 'bad_number'
       END AS reason
FROM {_MESSAGES}
WHERE reason IS NOT NULL
"""

HOURLY_FEED_HEALTH = f"""
SELECT sent_at::DATE AS day, hour(sent_at)::INTEGER AS hour, count(*) AS messages,
       count(*) FILTER (body IS NULL) AS unreadable,
       count(body) FILTER (cases IS NULL) AS without_cases,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late
FROM {_MESSAGES}
GROUP BY ALL
"""

DAILY_PERCENTAGE_LOG = f"""
SELECT *, round(1000 * sum_cases / nullif(sum_pop, 0)) / 10 AS percentage
FROM (
    SELECT received_at::DATE AS day, country,
           sum(sum(cases)) OVER so_far AS sum_cases, sum(sum(people)) OVER so_far AS sum_pop
    FROM {_MESSAGES}
    GROUP BY day, country
    WINDOW so_far AS (PARTITION BY country ORDER BY day)
)
"""

BACKFILLED_PERCENTAGE = f"""
SELECT nullif(place, '') AS country, count(*) AS row_count, {RATE_COLUMNS}
FROM (
    SELECT country AS place, cases, people FROM {_MESSAGES}
    UNION ALL
    SELECT country, suicides_no, population FROM ({TYPED_RECORDS})
)
GROUP BY country
"""

PREDICTED_CASES = f"""
WITH line AS (
    SELECT if(min(population) < max(population), regr_slope(suicides_no, population), 0) AS slope,
           avg(suicides_no) - slope * avg(population) AS intercept
    FROM ({COMPLETE_RECORDS})
)
SELECT message_id, people AS population, cases AS suicides_no,
       (SELECT intercept FROM line) + (SELECT slope FROM line) * people AS prediction
FROM {_MESSAGES}
WHERE people IS NOT NULL
"""

COHORT_RATES = f"""
SELECT sex, age, count(*) AS messages,
       sum(cases) * 100000 / nullif(sum(people), 0) AS cases_per_100k
FROM {_MESSAGES}
GROUP BY sex, age
"""
