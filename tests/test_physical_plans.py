"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tallybrook.plans.live import reports as live
from tallybrook.plans.mortality import queries as mortality
from tallybrook.plans.movies import queries as movie_queries
from tallybrook.plans.movies import reports as movies
from tallybrook.plans.vehicles import queries as vehicle_queries
from tallybrook.plans.vehicles import reports as vehicles
from tallybrook.session import session_settings
from tallybrook.sources.tables import read_table, stream_table
from tallybrook.streaming.runner import await_all, start_report


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def extract_pushed_filters(plan):
    return re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan)[1]


def test_number_parsing_allows_predicate_pushdown_and_column_pruning(
    spark, odd_tables, plan_of
):
    plan = plan_of(mortality.country_total(spark, odd_tables))
    assert "EqualTo(country,Russian Federation)" in extract_pushed_filters(plan)
    assert "ReadSchema: struct<country:string,suicides_no:string>" in plan


def test_float_and_padded_genre_filters_are_pushed_down(spark, odd_tables, plan_of):
    plan = plan_of(movies.rating_year_ratio(read_table(spark, odd_tables, "movies")))
    for predicate in ("EqualTo(year,2020.0)", "StringStartsWith(genre,Action)"):
        assert predicate in extract_pushed_filters(plan)
    assert "rating" not in extract_pushed_filters(
        plan
    ), "file statistics would hide NaN ratings"
    plan = plan_of(
        vehicles.small_engines(read_table(spark, odd_tables, "vehicles"), below=1.4)
    )
    assert "LessThan(engine_size,1.4)" in extract_pushed_filters(plan)


def test_rate_parses_once_and_partially_aggregates_before_single_shuffle(
    spark, odd_tables, plan_of
):
    plan = plan_of(mortality.country_fraction(spark, odd_tables))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", live.LIVE_REPORTS)
def test_message_json_is_parsed_once(spark, odd_tables, plan_of, name):
    records_df = live.records(read_table(spark, odd_tables, "mortality_messages"))
    assert plan_of(live.LIVE_REPORTS[name].at_rest(records_df)).count("from_json") == 1


def test_deduplication_partially_aggregates_before_shuffle(spark, odd_tables, plan_of):
    records_df = live.records(read_table(spark, odd_tables, "mortality_messages"))
    assert re.search(
        r"Exchange.*\n.*partial_min", plan_of(live.first_sightings(records_df))
    )


def test_streaming_top_k_pushes_down_filters_and_prunes_columns(
    spark, odd_tables, output, capsys
):
    stream_df = stream_table(spark, odd_tables, "vehicles")
    running_report = start_report(
        stream_df, vehicles.LIVE_REPORTS["lowest_emission"], output
    )
    await_all([running_report.query])
    running_report.query.explain()

    plan = capsys.readouterr().out
    assert (
        "EqualTo(make,BMW)" in extract_pushed_filters(plan)
        and "engine_size" not in plan
    )
    assert running_report.query.lastProgress["stateOperators"] == []


def test_top_k_avoids_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(mortality.peak_row(spark, odd_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        mortality.rate_by_null_policy,
        mortality.cast_audit,
        movie_queries.null_profile,
        movie_queries.feature_bins,
    ],
)
def test_profiling_query_scans_table_once(spark, odd_tables, plan_of, query):
    assert plan_of(query(spark, odd_tables)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        mortality.cohort_ascending,
        mortality.country_year_totals,
        mortality.feature_vectors,
        mortality.regression,
        movie_queries.genre_index,
        movie_queries.mean_impute,
        vehicle_queries.cluster_sweep,
    ],
)
def test_plan_avoids_python_udfs_single_partition_and_cross_joins(
    spark, odd_tables, plan_of, query
):
    plan = plan_of(query(spark, odd_tables))
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)
