"""DuckDB SQL equivalents of the movie queries with exact results, run against a ``movies`` view."""

from tallybrook.plans.duckdb_fragments import parse_double_sql

_LISTINGS = "SELECT * EXCLUDE (landed_at) FROM movies"

_NUMERIC_FEATURES = f"""(
    SELECT row_id, genre, if(isnan(rating), NULL, rating::DOUBLE) AS label,
           TRY_CAST(trunc(vote_count::DOUBLE) AS INTEGER) AS votes, {parse_double_sql("gross")} AS takings,
           TRY_CAST(trunc(year::DOUBLE) AS INTEGER) AS released
    FROM movies
    WHERE genre IS NOT NULL
)"""

_IMPUTED_FEATURES = """
coalesce(votes, trunc(avg(votes) OVER ())::INTEGER) AS vote_count_imputed,
coalesce(takings, avg(takings) OVER ()) AS gross_imputed,
coalesce(released, trunc(avg(released) OVER ())::INTEGER) AS year_imputed
"""

MOVIES_OF_YEAR = f"{_LISTINGS} WHERE year = 2020"

NAMES_STARTING_WITH_A = f"{_LISTINGS} WHERE name LIKE 'A%'"

FIRST_ACTION_MATCH = f"""
{_LISTINGS} WHERE name LIKE 'The%' AND rtrim(genre, ' ') = 'Action'
ORDER BY landed_at, row_id LIMIT 1
"""

LOWEST_RATED = f"{_LISTINGS} ORDER BY rating NULLS FIRST, row_id LIMIT 1"

HIGHEST_RATED = """
SELECT DISTINCT name, rating FROM movies ORDER BY rating DESC NULLS LAST, name NULLS LAST LIMIT 1
"""

DRAMA_COUNT = (
    "SELECT count(*) AS nbr_drama_movies FROM movies WHERE rtrim(genre, ' ') = 'Drama'"
)

RATING_YEAR_RATIO = """
SELECT sum(rating::DOUBLE) / sum(year::DOUBLE) AS sum_rating_year
FROM movies WHERE year = 2020 AND rtrim(genre, ' ') = 'Action' AND rating >= 8
"""

RATING_SUM = """
SELECT sum(rating::DOUBLE) AS sum_rating
FROM movies WHERE year = 2019 AND rtrim(genre, ' ') = 'Action; Drama; Sci-Fi'
"""

DAILY_LEADERBOARDS = """
SELECT day, row_number() OVER best::INTEGER AS position, name, rating
FROM (SELECT DISTINCT landed_at::DATE AS day FROM movies)
JOIN (SELECT name, rating, min(landed_at)::DATE AS since FROM movies GROUP BY ALL) ON since <= day
WINDOW best AS (PARTITION BY day ORDER BY rating DESC NULLS LAST, name NULLS LAST)
QUALIFY position <= 10
"""

PREVIEW = """
SELECT * EXCLUDE (landed_at) REPLACE (
    if(length(id) > 20, id[1:17] || '...', id) AS id,
    if(length(name) > 20, name[1:17] || '...', name) AS name,
    if(length(genre) > 20, genre[1:17] || '...', genre) AS genre,
    if(length(gross) > 20, gross[1:17] || '...', gross) AS gross
)
FROM movies ORDER BY row_id LIMIT 20
"""

NULL_PROFILE = """
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id, landed_at))) FROM movies)
    ON COLUMNS(*) INTO NAME column_with_null_value VALUE null_values_count
)
WHERE null_values_count > 0
"""

GENRE_INDEX = """
SELECT row_id, genre, (dense_rank() OVER (ORDER BY uses DESC, genre) - 1)::DOUBLE AS genre_index
FROM (SELECT *, count(*) OVER (PARTITION BY genre) AS uses FROM movies WHERE genre IS NOT NULL)
"""

MEAN_IMPUTED = f"""
SELECT row_id, coalesce(label, avg(label) OVER ()) AS label_imputed, {_IMPUTED_FEATURES}
FROM {_NUMERIC_FEATURES}
"""

FEATURE_TABLE = f"""
SELECT row_id, label,
       [dense_rank() OVER (ORDER BY uses DESC, genre) - 1,
        vote_count_imputed, gross_imputed, year_imputed]::DOUBLE[] AS features
FROM (
    SELECT *, count(*) OVER (PARTITION BY genre) AS uses, {_IMPUTED_FEATURES}
    FROM {_NUMERIC_FEATURES} WHERE isfinite(label)
)
"""

FREQUENT_RATINGS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, rating)::INTEGER AS position,
       rating::DOUBLE AS label, count(*) AS count
FROM movies WHERE genre IS NOT NULL AND isfinite(rating)
GROUP BY rating
QUALIFY position <= 20
"""

LATEST_LISTINGS = """
SELECT id, * EXCLUDE (id, landed_at), count(*) OVER (PARTITION BY id) AS listings
FROM movies WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, row_id DESC) = 1
"""

TAG_SCORECARD = """
SELECT tag, year, count(*) AS row_count, count(rating) AS rated, sum(rating) AS sum_rating,
       count(*) FILTER (rating >= 8) AS highly_rated, 100 * highly_rated / row_count AS percentage
FROM (
    SELECT unnest(if(len(tags) > 0, tags, [NULL])) AS tag, if(isfinite(year), year, NULL) AS year,
           if(isfinite(rating), rating::DOUBLE, NULL) AS rating
    FROM (
        SELECT *, list_distinct([nullif(trim(part, ' '), '') FOR part IN split(genre, ';')]) AS tags
        FROM movies
    )
)
GROUP BY tag, year
"""
