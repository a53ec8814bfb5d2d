"""Tests for jobs that read CSV folders, using synthetic movie, vehicle and mortality data."""

import pyarrow.parquet as pq
import pytest

from tallybrook.plans.mortality import jobs as mortality
from tallybrook.plans.movies import jobs as movies
from tallybrook.plans.vehicles import jobs as vehicles
from tallybrook.sources.csv_folders import CsvFolder
from tests import brute_force
from tests.odd_tables import make_edge_case_csv_lines
from tests.support import add_csv_file, assert_rows_equal, uncommit_last_batch


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def files(spark, inbox):
    return CsvFolder(spark, str(inbox))


def test_streaming_movie_reports_recover_after_crash(files, inbox, output):
    add_csv_file(
        inbox,
        "header",
        "1,The One,8.5,,5,Action  ,1,2020",
        '2,"A, B",4,,,Drama ,,2020.0',
    )
    initial_summary = dict(
        movies.summarize(movies.watch_folder(files, output)).collect()
    )
    assert (initial_summary["all"], initial_summary["lowest_rated"]) == (2, 4.0)

    uncommit_last_batch(output)
    new_lines = [
        "3,The Two,9.5,,,Action,,2020",
        "4,a,n/a",
        "5,x,6,,,Action; Drama; Sci-Fi ,,2019",
    ]
    add_csv_file(inbox, "header", *new_lines)
    tables = movies.watch_folder(files, output)
    assert dict(movies.summarize(tables).collect()) == {
        "all": 5,
        "of_year": 3,
        "like": 1,
        "first_match": 1,
        "lowest_rated": None,
        "highest_rated": 9.5,
        "genre_count": 1,
        "rating_year_ratio": 18 / 4040,
        "rating_sum": 6.0,
    }
    assert_rows_equal(
        tables["first_match"],
        [("1", "The One", 8.5, None, 5.0, "Action  ", "1", 2020.0)],
    )


def test_streaming_vehicle_reports_recover_after_crash(files, inbox, output):
    small_engine_line = "BMW,One,Compact,1.4,4,M6,Z,6.9,7.0,7,40,120"
    add_csv_file(inbox, "header", *[small_engine_line] * 7)
    vehicles.watch_folder(files, output)
    uncommit_last_batch(output)
    add_csv_file(
        inbox, "header", *[small_engine_line] * 7, 'BMW,Old,Van,100,V6,A4,z,"9,5"'
    )
    assert_rows_equal(
        vehicles.summarize(vehicles.watch_folder(files, output)),
        [
            ("total", 1, 15),
            ("small_engines", 10, None),
            ("by_fuel", 10, None),
            ("lowest_emission", 10, 9 * 120),
            ("city_frequency", 1, 14),
            ("highway_frequency", 0, 0),
            ("cylinder_count", 1, 14),
            ("engine_range_count", 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("dataset", "job"),
    [("mortality", mortality.study_population), ("vehicles", vehicles.study_engines)],
)
def test_study_matches_brute_force_regardless_of_file_layout(
    spark, files, inbox, output, dataset, job
):
    header, *lines = make_edge_case_csv_lines(dataset)
    add_csv_file(inbox, header, *lines)
    study = job(files, output, seed=5)

    scored_pdf = study.scored.toPandas()
    brute_force.assert_holdout_regression(scored_pdf)
    brute_force.assert_two_clusters(scored_pdf)
    summary_pdf = scored_pdf.groupby(["cluster", "centre"]).silhouette.agg(
        ["size", "first"]
    )
    assert_rows_equal(
        study.tables["clusters"], summary_pdf.reset_index().itertuples(index=False)
    )
    assert study.tables["column_types"].count() == len(header.split(","))
    prediction_files = sorted(study.tables["test_predictions"].inputFiles())
    labels = [
        label
        for file in prediction_files
        for label in pq.read_table(file)["label"].to_pylist()
    ]
    assert labels == sorted(scored_pdf[scored_pdf.split == "test"].label, reverse=True)

    reordered_dir = inbox.with_name("elsewhere")
    for offset in range(3):
        add_csv_file(reordered_dir, header, *reversed(lines[offset::3]))
    assert_rows_equal(
        job(CsvFolder(spark, str(reordered_dir)), output, seed=5).scored, study.scored
    )


def test_study_requires_only_feature_and_label_to_be_numeric(files, inbox, output):
    valid_line = "a,b,c,2.0,4.0,d,e,9 L,x,y,z,many"
    invalid_lines = [valid_line.replace("4.0", "V6"), valid_line.replace("x", "")]
    add_csv_file(inbox, "header", *[valid_line] * 9, *invalid_lines)
    scored_df = vehicles.study_engines(files, output).scored.drop("split")
    assert_rows_equal(scored_df, [(2.0, 4.0, 4.0, 0, 2.0, None)] * 9)


def test_study_returns_empty_results_for_empty_input(files, inbox, output):
    add_csv_file(inbox, "header")
    study = mortality.study_population(files, output)
    assert study.scored.isEmpty() and study.tables["clusters"].isEmpty()
