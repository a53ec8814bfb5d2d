"""DuckDB SQL fragments shared by the datasets' ``duckdb_sql`` modules."""


def parse_double_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, or returns null if it is invalid."""
    pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def linear_regression_sql(totals_query: str, feature_col: str, label_col: str) -> str:
    """Build SQL that adds least-squares ``prediction`` and ``rmse`` columns to ``totals_query``."""
    return f"""
    SELECT *, sqrt(avg((prediction - {label_col}) ** 2) OVER ()) AS rmse
    FROM (
        SELECT *, avg({label_col}) OVER () + ({feature_col} - avg({feature_col}) OVER ())
                  * if(min({feature_col}) OVER () < max({feature_col}) OVER (),
                       regr_slope({label_col}, {feature_col}) OVER (), 0) AS prediction
        FROM ({totals_query})
    )
    """


def bisecting_kmeans_sql(features_query: str) -> str:
    """Build SQL for 20 iterations of bisecting k-means on column ``x`` of ``features_query``."""
    return f"""
    WITH RECURSIVE points AS MATERIALIZED ({features_query}),
    steps(step, low, high) AS (
        SELECT 0, avg(x), avg(x) FROM points
        UNION ALL
        SELECT step + 1,
               (SELECT avg(x) FROM points WHERE x <= (low + high) / 2),
               coalesce((SELECT avg(x) FROM points WHERE x > (low + high) / 2), high)
        FROM steps WHERE step < 20
    ),
    last_step AS MATERIALIZED (SELECT [low, high] AS centres FROM steps WHERE step = 20),
    members AS (
        SELECT *, (abs(x - centres[2]) < abs(x - centres[1]))::INTEGER AS cluster
        FROM (SELECT x, (SELECT centres FROM last_step) AS centres FROM points)
    ),
    shapes AS (
        SELECT cluster, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance
        FROM members GROUP BY cluster
    ),
    distances AS (
        SELECT members.cluster, centres[members.cluster + 1] AS centre, own.n,
               ((x - own.mean) ** 2 + own.variance) * own.n / nullif(own.n - 1, 0) AS a,
               (x - other.mean) ** 2 + other.variance AS b
        FROM members
        JOIN shapes AS own ON own.cluster = members.cluster
        LEFT JOIN shapes AS other ON other.cluster = 1 - members.cluster
    ),
    scores AS (
        SELECT *, CASE WHEN b IS NULL THEN NULL WHEN n = 1 THEN 0
                       ELSE (b - a) / greatest(a, b) END AS score
        FROM distances
    )
    SELECT cluster, centre, count(*) AS row_count, (SELECT avg(score) FROM scores) AS silhouette
    FROM scores GROUP BY cluster, centre
    """
