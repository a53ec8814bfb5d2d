"""DuckDB SQL equivalents of the vehicle queries with exact results, using a ``vehicles`` view."""

from tallybrook.plans.duckdb_fragments import (
    linear_regression_sql,
    bisecting_kmeans_sql,
)

_FLOATS = "COLUMNS('engine_size|fuel_con_.*')"
FINITE_ROWS = f"""(
    SELECT * FROM (SELECT * FROM vehicles WHERE COLUMNS(*) IS NOT NULL) WHERE isfinite({_FLOATS})
)"""

_RAREST_VALUES = """
SELECT row_number() OVER (ORDER BY count(*), {name})::INTEGER AS position, {name}, count(*) AS count
FROM vehicles WHERE {name} < 7
GROUP BY {name}
QUALIFY position <= 10
"""

VEHICLE_COUNT = "SELECT count(*) AS total FROM vehicles"

LOWEST_EMISSION = """
SELECT row_number() OVER cleanest::INTEGER AS position, make, model, fuel_type, co2_emission
FROM vehicles WHERE make = 'BMW'
WINDOW cleanest AS (ORDER BY co2_emission NULLS FIRST, model NULLS FIRST, fuel_type NULLS FIRST)
QUALIFY position <= 10
"""

RAREST_CITY_CONSUMPTION = _RAREST_VALUES.format(name="fuel_con_city")

RAREST_HIGHWAY_CONSUMPTION = _RAREST_VALUES.format(name="fuel_con_hwy")

FOUR_CYLINDER_COUNT = """
SELECT cylinders, count(*) AS count FROM vehicles WHERE cylinders = 4 GROUP BY cylinders
"""

ENGINE_RANGE_COUNT = """
SELECT engine_size, count(*) AS count
FROM vehicles WHERE engine_size BETWEEN 50 AND 100 GROUP BY engine_size
"""

COMPLETE_ROWS = f"""
SELECT * EXCLUDE (landed_at)
FROM (SELECT * FROM vehicles WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT isnan({_FLOATS})
"""

MAKE_CLASS_TOTALS = f"""
SELECT row_number() OVER (ORDER BY make, vehicle_class) AS position, make, vehicle_class,
       sum(cylinders)::BIGINT AS cylinders, sum(engine_size::DOUBLE) AS engine_size_l
FROM ({COMPLETE_ROWS})
GROUP BY make, vehicle_class
"""

PREMIUM_FUEL_MAKES = """
SELECT make, count(*) AS total FROM vehicles WHERE fuel_type = 'Z'
GROUP BY make ORDER BY total DESC, make NULLS FIRST LIMIT 10
"""

TOTALS_REGRESSION = linear_regression_sql(
    f"""
    SELECT make, vehicle_class, sum(cylinders)::BIGINT AS cylinders,
           sum(engine_size::DOUBLE) AS engine_size_l
    FROM {FINITE_ROWS} GROUP BY make, vehicle_class
    """,
    "engine_size_l",
    "cylinders",
)

ENGINE_CLUSTERS = bisecting_kmeans_sql(
    f"SELECT engine_size::DOUBLE AS x FROM {FINITE_ROWS}"
)

CLASS_SILHOUETTE = f"""
WITH points AS (
    SELECT vehicle_class, [engine_size::DOUBLE, cylinders, fuel_con_comb::DOUBLE] AS point
    FROM {FINITE_ROWS}
),
classes AS (
    SELECT vehicle_class, count(*) AS n, [avg(point[1]), avg(point[2]), avg(point[3])] AS centre,
           var_pop(point[1]) + var_pop(point[2]) + var_pop(point[3]) AS variance
    FROM points GROUP BY vehicle_class
),
distances AS (
    SELECT vehicle_class, n,
           (list_distance(point, centre) ** 2 + variance) * n / nullif(n - 1, 0) AS a,
           (SELECT min(list_distance(point, other.centre) ** 2 + other.variance)
            FROM classes AS other WHERE other.vehicle_class <> points.vehicle_class) AS b
    FROM points JOIN classes USING (vehicle_class)
),
scores AS (
    SELECT vehicle_class,
           CASE WHEN b IS NULL THEN NULL WHEN n = 1 OR greatest(a, b) = 0 THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
    FROM distances
)
SELECT vehicle_class, count(*) AS row_count, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY vehicle_class
"""
