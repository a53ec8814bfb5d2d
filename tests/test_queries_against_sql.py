"""Compare every exact-result query with its DuckDB reference on stored, edge-case and empty tables."""

from functools import partial

import pytest

from tallybrook.plans.live import duckdb_sql as live_sql
from tallybrook.plans.live import queries as live
from tallybrook.plans.mortality import duckdb_sql as mortality_sql
from tallybrook.plans.mortality import queries as mortality
from tallybrook.plans.movies import duckdb_sql as movies_sql
from tallybrook.plans.movies import queries as movies
from tallybrook.plans.vehicles import duckdb_sql as vehicles_sql
from tallybrook.plans.vehicles import queries as vehicles
from tallybrook.session import run_concurrently
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    mortality.count: mortality_sql.RECORD_COUNT,
    mortality.by_sex: mortality_sql.RECORDS_BY_SEX,
    mortality.by_cohort: mortality_sql.RECORDS_BY_COHORT,
    mortality.peak_row: mortality_sql.PEAK_RECORD,
    mortality.cohort_ascending: mortality_sql.COHORT_BY_CASES,
    mortality.country_total: mortality_sql.COUNTRY_TOTAL,
    mortality.year_fraction: mortality_sql.YEAR_FRACTION,
    mortality.country_fraction: mortality_sql.COUNTRY_FRACTION,
    mortality.country_year_totals: mortality_sql.COUNTRY_YEAR_TOTALS,
    mortality.rate_by_null_policy: mortality_sql.RATE_BY_NULL_POLICY,
    mortality.cast_audit: mortality_sql.CAST_AUDIT,
    mortality.feature_vectors: mortality_sql.FEATURE_VECTORS,
    mortality.totals_regression: mortality_sql.TOTALS_REGRESSION,
    mortality.clusters: mortality_sql.POPULATION_CLUSTERS,
    mortality.line_by_sql: mortality_sql.CASES_REGRESSION,
    live.decoded_messages: live_sql.DECODED_MESSAGES,
    live.count: live_sql.MESSAGE_COUNT,
    live.rows_per_country: live_sql.MESSAGES_PER_COUNTRY,
    live.by_sex: live_sql.MESSAGES_BY_SEX,
    live.by_cohort: live_sql.MESSAGES_BY_COHORT,
    live.country_max: live_sql.COUNTRY_MAX,
    live.cohort_min: live_sql.COHORT_MIN,
    live.country_total: live_sql.COUNTRY_TOTAL,
    live.year_percentage: live_sql.YEAR_PERCENTAGE,
    live.country_percentage: live_sql.COUNTRY_PERCENTAGE,
    live.replay_safe_percentage: live_sql.DEDUPLICATED_PERCENTAGE,
    live.running_regression: live_sql.RUNNING_REGRESSION,
    live.side_by_side: live_sql.REPORT_SUMMARY,
    live.dead_letters: live_sql.DEAD_LETTERS,
    live.hourly_feed_health: live_sql.HOURLY_FEED_HEALTH,
    live.rate_update_log: live_sql.DAILY_PERCENTAGE_LOG,
    live.expected_cases: live_sql.PREDICTED_CASES,
    live.backfill_then_live: live_sql.BACKFILLED_PERCENTAGE,
    live.topic_subscription: live_sql.COUNTRY_PERCENTAGE,
    live.console_view: live_sql.COUNTRY_PERCENTAGE,
    live.cohort_rates_by_sql: live_sql.COHORT_RATES,
    movies.of_year: movies_sql.MOVIES_OF_YEAR,
    movies.like: movies_sql.NAMES_STARTING_WITH_A,
    movies.first_match: movies_sql.FIRST_ACTION_MATCH,
    movies.lowest_rated: movies_sql.LOWEST_RATED,
    movies.highest_rated: movies_sql.HIGHEST_RATED,
    movies.genre_count: movies_sql.DRAMA_COUNT,
    movies.rating_year_ratio: movies_sql.RATING_YEAR_RATIO,
    movies.rating_sum: movies_sql.RATING_SUM,
    movies.leaderboard_snapshots: movies_sql.DAILY_LEADERBOARDS,
    movies.catalogue: movies_sql.LATEST_LISTINGS,
    movies.tag_scorecard: movies_sql.TAG_SCORECARD,
    movies.preview: movies_sql.PREVIEW,
    movies.null_profile: movies_sql.NULL_PROFILE,
    movies.genre_index: movies_sql.GENRE_INDEX,
    movies.mean_impute: movies_sql.MEAN_IMPUTED,
    movies.feature_table: movies_sql.FEATURE_TABLE,
    movies.rating_frequency: movies_sql.FREQUENT_RATINGS,
    vehicles.count: vehicles_sql.VEHICLE_COUNT,
    vehicles.lowest_emission: vehicles_sql.LOWEST_EMISSION,
    vehicles.city_frequency: vehicles_sql.RAREST_CITY_CONSUMPTION,
    vehicles.highway_frequency: vehicles_sql.RAREST_HIGHWAY_CONSUMPTION,
    vehicles.cylinder_count: vehicles_sql.FOUR_CYLINDER_COUNT,
    vehicles.engine_range_count: vehicles_sql.ENGINE_RANGE_COUNT,
    vehicles.complete_rows: vehicles_sql.COMPLETE_ROWS,
    vehicles.make_class_totals: vehicles_sql.MAKE_CLASS_TOTALS,
    vehicles.totals_regression: vehicles_sql.TOTALS_REGRESSION,
    vehicles.clusters: vehicles_sql.ENGINE_CLUSTERS,
    vehicles.class_silhouette: vehicles_sql.CLASS_SILHOUETTE,
    vehicles.premium_fuel_makes: vehicles_sql.PREMIUM_FUEL_MAKES,
    vehicles.premium_fuel_makes_live: vehicles_sql.PREMIUM_FUEL_MAKES,
}

QUERIES_REQUIRING_NON_NULL_VALUES = (movies.mean_impute, movies.feature_table)


def name_of(query):
    return f"{query.__module__.split('.')[-2]}.{query.__name__}"


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(
    spark, stored_tables, odd_tables, empty_tables, query
):
    def assert_matches_reference(folder):
        try:
            assert_matches_sql(query(spark, folder), folder, REFERENCE_SQL[query])
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    folders = [
        stored_tables,
        odd_tables,
        *([] if query in QUERIES_REQUIRING_NON_NULL_VALUES else [empty_tables]),
    ]
    run_concurrently(
        spark, [partial(assert_matches_reference, folder) for folder in folders]
    )


@pytest.mark.parametrize(
    "query", [*QUERIES_REQUIRING_NON_NULL_VALUES, movies.median_impute], ids=name_of
)
def test_imputation_fails_on_empty_table(spark, empty_tables, query):
    with pytest.raises(Exception, match="surrogate cannot be computed"):
        query(spark, empty_tables)
