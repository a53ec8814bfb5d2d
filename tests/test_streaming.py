"""Tests for streaming reports across multiple micro-batches, restarts and failures."""

import shutil
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true

from tallybrook.operators.aggregates import count_rows
from tallybrook.plans.live import monitoring
from tallybrook.plans.live import reports as live
from tallybrook.plans.movies import jobs as movie_jobs
from tallybrook.plans.movies import reports as movies
from tallybrook.plans.vehicles import reports as vehicles
from tallybrook.session import session_settings
from tallybrook.sources.tables import read_table, stream_table
from tallybrook.storage.tables import KeyedTable, ResultTable, read_output
from tallybrook.streaming.console import print_report, print_reports, print_stream
from tallybrook.streaming.reports import AppendReport, OverwriteReport, unchanged
from tallybrook.streaming.runner import (
    await_all,
    run_report,
    run_side_by_side,
    start_report,
)
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    NOON,
    add_to_table,
    assert_rows_equal,
    wait_until,
    uncommit_last_batch,
    in_background,
    make_movie,
    make_vehicle,
)

# Reports whose results depend on row order are tested separately.
ORDER_DEPENDENT_REPORTS = ("first_match", "small_engines", "by_fuel")

CATALOGS = {
    "records": (
        "mortality_messages",
        live.records,
        {
            **live.LIVE_REPORTS,
            "blended": live.BLENDED_PERCENTAGE,
            "replay_safe": live.DEDUPLICATED_PERCENTAGE,
            "line": live.RUNNING_REGRESSION,
        },
    ),
    "messages": (
        "mortality_messages",
        unchanged,
        {"health": monitoring.FEED_HEALTH, "screened": monitoring.VALIDATED_MESSAGES},
    ),
    "movies": (
        "movies",
        unchanged,
        {
            **movies.LIVE_REPORTS,
            "five_best": movies.LIVE_REPORTS["highest_rated"].with_parameters(k=5),
            "titles": movies.TITLES_PER_GENRE,
        },
    ),
    "vehicles": ("vehicles", unchanged, vehicles.LIVE_REPORTS),
}


@pytest.mark.parametrize(
    ("table", "prepare", "catalog"), CATALOGS.values(), ids=CATALOGS
)
def test_streaming_matches_batch_after_crash_recovery(
    spark, tmp_path, output, table, prepare, catalog
):
    reports = {
        name: report
        for name, report in catalog.items()
        if name not in ORDER_DEPENDENT_REPORTS
    }
    rows = make_edge_case_rows()[table]
    for batch in (rows[:200], rows[200:400], rows[400:]):
        add_to_table(tmp_path, table, batch)
        stream_df = prepare(stream_table(spark, str(tmp_path), table))
        results = run_side_by_side(stream_df, reports, output, shared="shared")
        uncommit_last_batch(output)

    static_df = prepare(read_table(spark, str(tmp_path), table))
    for name, report in reports.items():
        assert_rows_equal(results[name], report.at_rest(static_df))


def test_empty_source_yields_zero_total_and_empty_reports(spark, tmp_path, output):
    (tmp_path / "vehicles.parquet").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "vehicles")
    results = run_side_by_side(
        stream_df, vehicles.LIVE_REPORTS, output, shared="shared"
    )
    assert_rows_equal(results.pop("total"), [(0,)])
    assert all(df.isEmpty() for df in results.values())


def test_duplicate_names_do_not_change_approx_distinct_count(spark, tmp_path, output):
    results = []
    for _ in range(2):
        add_to_table(
            tmp_path, "movies", [make_movie(row_id) for row_id in range(30_000)]
        )
        stream_df = stream_table(spark, str(tmp_path), "movies")
        results += run_report(stream_df, movies.TITLES_PER_GENRE, output).collect()

    first_run, second_run = results
    assert (first_run["row_count"], second_run["row_count"]) == (30_000, 60_000)
    assert (
        first_run["distinct_names"]
        == second_run["distinct_names"]
        == pytest.approx(30_000, rel=0.1)
    )


def test_limit_applies_across_batches_without_retracting_rows(spark, tmp_path, output):
    report = vehicles.LIVE_REPORTS["by_fuel"].with_parameters(fuel="D", n=3)
    for model in ("first", "second", "third"):
        add_to_table(
            tmp_path,
            "vehicles",
            [make_vehicle(n, model=model, fuel_type="D") for n in (1, 2)],
        )
        result_df = run_report(
            stream_table(spark, str(tmp_path), "vehicles"), report, output
        )
        uncommit_last_batch(output)
    assert_rows_equal(result_df.select("model"), [("first",), ("first",), ("second",)])


def test_first_match_returns_earliest_row_of_first_matching_batch(
    spark, tmp_path, output
):
    def make_match(row_id, hours):
        landed_at = NOON + timedelta(hours=hours)
        return make_movie(row_id, name="Theory", genre="Action  ", landed_at=landed_at)

    for batch in (
        [make_movie(1)],
        [make_match(2, 5), make_match(4, 1), make_match(3, 1)],
        [make_match(0, 0)],
    ):
        add_to_table(tmp_path, "movies", batch)
        stream_df = stream_table(spark, str(tmp_path), "movies")
        result_df = run_report(stream_df, movies.LIVE_REPORTS["first_match"], output)
        uncommit_last_batch(output)
    assert_rows_equal(result_df.select("row_id"), [(3,)])


@pytest.mark.parametrize("name", ["all", "genre_count", "first_match"])
def test_rejects_existing_output_without_checkpoint(spark, tmp_path, output, name):
    add_to_table(tmp_path, "movies", [make_movie(1)])
    stream_df = stream_table(spark, str(tmp_path), "movies")
    run_report(stream_df, movies.LIVE_REPORTS[name], output)
    output_copy = shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        run_report(stream_df, movies.LIVE_REPORTS[name], str(output_copy))


def test_newly_added_report_is_backfilled(spark, tmp_path, output):
    reports = {}
    for name in ("early", "late"):
        add_to_table(tmp_path, "movies", [make_movie(1)])
        reports[name] = OverwriteReport(count_rows)
        stream_df = stream_table(spark, str(tmp_path), "movies")
        results = run_side_by_side(stream_df, reports, output, "all")
    assert results["early"].collect() == results["late"].collect() == [(2,)]


def test_running_reports_process_new_files_until_stopped(spark, tmp_path, output):
    add_to_table(tmp_path, "movies", [make_movie(1)])
    stream_df = stream_table(spark, str(tmp_path), "movies")
    reports = {"total": OverwriteReport(count_rows)}

    def read_total():
        return read_output(spark, f"{output}/total").first()[0]

    run_until_stopped = partial(
        run_side_by_side, stream_df, reports, output, "all", every="0.2 seconds"
    )
    with in_background(spark, run_until_stopped):
        wait_until(lambda: read_total() == 1)
        add_to_table(tmp_path, "movies", [make_movie(2), make_movie(3)])
        wait_until(lambda: read_total() == 3)


def test_report_failure_stops_all_queries_and_propagates(spark, tmp_path, output):
    add_to_table(tmp_path, "movies", [make_movie(1)])
    failing_report = AppendReport(
        lambda df: df.filter(assert_true(df.row_id < 0, "broken").isNull())
    )
    reports = {"total": OverwriteReport(count_rows), "broken": failing_report}
    stream_df = stream_table(spark, str(tmp_path), "movies")
    with pytest.raises(StreamingQueryException, match="broken"):
        run_side_by_side(stream_df, reports, output, "all", every="0.2 seconds")
    assert spark.streams.active == []


def test_daily_leaderboards_resume_without_gaps_or_duplicates(
    spark, tmp_path, output, monkeypatch
):
    def add_listing(day, name, rating):
        listing = make_movie(
            day, name=name, rating=rating, landed_at=NOON + timedelta(days=day)
        )
        add_to_table(tmp_path, "movies", [listing])

    def run_job():
        stream_df = stream_table(spark, str(tmp_path), "movies")
        return movie_jobs.log_daily_leaderboards(stream_df, output)

    def fail_write(*args, **kwargs):
        raise OSError("stopped")

    add_listing(0, "good", 7.0)
    add_listing(1, "good", 7.0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "write", fail_write)
        run_job()
    add_listing(3, "better", 8.0)

    expected = [
        (date(2024, 3, 4), 1, "good", 7.0),
        (date(2024, 3, 5), 1, "good", 7.0),
        (date(2024, 3, 7), 1, "better", 8.0),
        (date(2024, 3, 7), 2, "good", 7.0),
    ]
    assert_rows_equal(run_job(), expected)
    uncommit_last_batch(output)
    assert_rows_equal(run_job(), expected)

    add_listing(1, "late", 1.0)
    late_rows = [(date(2024, 3, 5), 2, "late", 1.0), (date(2024, 3, 7), 3, "late", 1.0)]
    assert_rows_equal(run_job(), expected + late_rows)
    assert KeyedTable.open(spark, output).last_write().count() == 5


def test_catalogue_keeps_latest_listing_regardless_of_arrival_order(
    spark, tmp_path, output
):
    def make_listing(row_id, hours, **overrides):
        return make_movie(
            row_id,
            **{"id": "a", "landed_at": NOON + timedelta(hours=hours), **overrides},
        )

    batches = [
        [make_listing(2, 5), make_listing(7, 0, id=""), make_listing(8, 0, id=None)],
        [make_listing(3, 5, name=None)],
        [make_listing(9, 1), make_listing(1, 5)],
    ]
    for batch in batches:
        add_to_table(tmp_path, "movies", batch)
        catalogue_df = movie_jobs.upsert_catalogue(
            stream_table(spark, str(tmp_path), "movies"), output
        )
        uncommit_last_batch(output)
    expected = [("a", 3, None, 4), ("", 7, "Film 7", 1)]
    assert_rows_equal(catalogue_df.select("id", "row_id", "name", "listings"), expected)
    assert_rows_equal(
        KeyedTable.open(spark, output).last_write().select("id"), [("a",)]
    )


def test_tag_scorecard_counts_listing_once_per_distinct_tag(spark, tmp_path):
    genre_ratings = {" A ;B;; A  ": 8.0, "B; a": 7.9, " ; ": float("nan"), None: None}
    add_to_table(
        tmp_path,
        "movies",
        [make_movie(0, genre=g, rating=r) for g, r in genre_ratings.items()],
    )
    scorecard_df = movies.tag_scorecard(read_table(spark, str(tmp_path), "movies"))
    expected = [
        ("A", 1, 1, 100.0),
        ("B", 2, 2, 50.0),
        ("a", 1, 1, 0.0),
        (None, 2, 0, 0.0),
    ]
    assert_rows_equal(
        scorecard_df.select("tag", "row_count", "rated", "percentage"), expected
    )


def test_rejects_resume_with_different_report_or_parameters(spark, tmp_path, output):
    add_to_table(tmp_path, "movies", [make_movie(1)])
    stream_df = stream_table(spark, str(tmp_path), "movies")
    drama_report = movies.LIVE_REPORTS["genre_count"]
    run_report(stream_df, drama_report, output)
    add_to_table(tmp_path, "movies", [make_movie(2, genre="Action")])

    for other_report in (
        drama_report.with_parameters(genre="Action"),
        OverwriteReport(count_rows),
    ):
        with pytest.raises(
            RuntimeError, match="holds Replaced.genre_count, genre='Drama'"
        ):
            run_report(stream_df, other_report, output)
    assert_rows_equal(
        run_report(stream_df, drama_report.with_parameters(genre="Drama"), output),
        [(1,)],
    )


def test_rejects_upsert_into_table_with_incompatible_layout(spark, tmp_path, output):
    add_to_table(tmp_path, "movies", [make_movie(1)])
    ResultTable(spark, output).write(spark.range(1))
    with pytest.raises(RuntimeError, match="takes no upserts"):
        run_report(
            stream_table(spark, str(tmp_path), "movies"), movies.CATALOGUE, output
        )


@pytest.mark.parametrize(("asked", "expected"), [(None, 64), (3, 3)])
def test_state_partition_count_is_configurable(
    spark, tmp_path, output, asked, expected
):
    add_to_table(tmp_path, "movies", [make_movie(1)])
    report = OverwriteReport(
        lambda df: df.groupBy("year").count(), state_partitions=asked
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        running_report = start_report(
            stream_table(spark, str(tmp_path), "movies"), report, output
        )
    await_all([running_report.query])
    assert (
        running_report.query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        == expected
    )


@pytest.mark.parametrize("mode", ["append", "update", "complete"])
def test_console_respects_max_rows_in_each_output_mode(spark, tmp_path, capsys, mode):
    add_to_table(tmp_path, "movies", [make_movie(row_id) for row_id in range(5)])
    names_df = stream_table(spark, str(tmp_path), "movies").select("name")
    stream_df = names_df if mode == "append" else names_df.groupBy("name").count()
    await_all([print_stream(stream_df, mode, max_rows=3)])

    stdout = capsys.readouterr().out
    assert "Batch 0: 5 rows" in stdout and stdout.count("Film") == 3


def test_console_prints_sorted_aggregate(spark, tmp_path, capsys):
    add_to_table(tmp_path, "vehicles", [make_vehicle(1, fuel_con_hwy=6.5)])
    stream_df = stream_table(spark, str(tmp_path), "vehicles")
    await_all([print_report(stream_df, vehicles.LIVE_REPORTS["highway_frequency"])])
    await_all([print_stream(vehicles.highway_frequency(stream_df), "complete")])
    assert capsys.readouterr().out.count("6.5|") == 2


def test_console_prints_running_top_k(spark, tmp_path, capsys):
    add_to_table(tmp_path, "movies", [make_movie(1), make_movie(2, rating=9.0)])
    stream_df = stream_table(spark, str(tmp_path), "movies")
    await_all([print_report(stream_df, movies.LIVE_REPORTS["highest_rated"])])

    stdout = capsys.readouterr().out
    assert "Film 2" in stdout and "Film 1" not in stdout


def test_console_prints_concurrent_reports_while_running(spark, tmp_path, capsys):
    reports = {
        "total": OverwriteReport(count_rows),
        "two": AppendReport(lambda df: df.select("genre").limit(2)),
        "first": movies.LIVE_REPORTS["first_match"],
    }
    stdout_lines = []

    def has_printed_batch(batch_id, row_counts):
        stdout_lines.extend(capsys.readouterr().out.splitlines())
        expected = zip(reports, row_counts, strict=True)
        return all(
            f"Batch {batch_id} of {name}: {count} rows" in stdout_lines
            for name, count in expected
        )

    (tmp_path / "movies.parquet").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "movies")
    with in_background(
        spark, partial(print_reports, stream_df, reports, every="0.2 seconds")
    ):
        for batch_id, row_counts in enumerate([(1, 1, 1), (1, 1, 0), (1, 0, 0)]):
            add_to_table(
                tmp_path,
                "movies",
                [make_movie(batch_id, name=f"The {batch_id}", genre="Action")],
            )
            wait_until(partial(has_printed_batch, batch_id, row_counts))

    results = print_reports(stream_df, reports)
    assert results["total"].collect() == [(3,)] and results["two"].count() == 2
    failing_report = AppendReport(
        lambda df: df.filter(assert_true(df.row_id < 0, "broken").isNull())
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        print_reports(stream_df, {**reports, "broken": failing_report})
    assert spark.streams.active == []
