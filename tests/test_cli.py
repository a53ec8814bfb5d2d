"""Tests for the CLI, using synthetic input files."""

import re
import shlex

import pytest

from tallybrook.cli import main
from tallybrook.cli.commands import COMMANDS
from tallybrook.storage.tables import read_output
from tests.odd_tables import CELLS, make_edge_case_csv_lines
from tests.support import add_csv_file

# Maps each command line to a substring expected in its stdout.
CLI_CASES = {
    "inspect {csv}/vehicles": "|cylinders        |int",
    "ingest movies {csv}/movies {out} --files-per-batch 1": "600 records",
    "screen vehicles {csv}/vehicles {out}": "bad_number",
    "mortality-load {csv}/mortality {out}": "600 records",
    "mortality-reports {csv}/mortality {out}": "country_fraction",
    "mortality-study {csv}/mortality {out} --seed 3": "silhouette",
    "publish {csv}/mortality {out}": "",
    "csv-to-live-rate {csv}/mortality {out}/topic {out}/job": "Russian Federation",
    "live-rate {feed} {out} --replay-safe": "record_count",
    "backfilled-rate {tables}/mortality.parquet {feed} {out} --start latest": "row_count",
    "rate-history {feed} {out}": "2024-03-0",
    "mortality-watch {feed} {out} --reports total by_sex": "600.0",
    "dead-letters {feed} {out}": "missing_field",
    "feed-health {feed} {out}": "without_cases",
    "running-line {feed} {out}": "slope",
    "expected-cases {tables}/mortality.parquet {feed} {out}": "prediction",
    "movies-watch {csv}/movies {out} --reports first_match --set first_match.k=2": "2.0",
    "movies-leaderboards {tables}/movies.parquet {out}": "2024-03-07",
    "movies-catalogue {tables}/movies.parquet {out}": " movies",
    "movies-scorecard {csv}/movies {out} --min-rating 7": "highly_rated",
    "movies-forest {csv}/movies {out}": "model_summary",
    "movies-score {tables}/movies.parquet {csv}/movies {out}": "prediction",
    "vehicles-watch {csv}/vehicles {out} --reports total": "600",
    "vehicles-study {csv}/vehicles {out}": "test_predictions",
    "console mortality {feed} country_total --set 'country_total.country=A, \"B\"'": 'A, "B"',
    "console vehicles {csv}/vehicles total by_fuel": "Batch 0 of by_fuel",
    "sql 'SELECT max(Cylinders) * 111 FROM cars' --view Cars csv {csv}/vehicles": "888",
    "sql 'SELECT count(*) FROM feed' --view feed mortality {feed} --mode complete": "600",
    "show {tables}/movies.parquet": "rating: float",
}


@pytest.fixture(scope="module")
def csv_folders(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for dataset in CELLS:
        add_csv_file(folder / dataset, *make_edge_case_csv_lines(dataset))
    return folder


@pytest.fixture
def run(spark, csv_folders, odd_tables, output):
    feed_path = f"{odd_tables}/mortality_messages.parquet"
    paths = {"csv": csv_folders, "tables": odd_tables, "feed": feed_path, "out": output}
    return lambda line: main([arg.format(**paths) for arg in shlex.split(line)])


def test_cli_cases_cover_all_commands():
    assert {line.split()[0] for line in CLI_CASES} == set(COMMANDS)


@pytest.mark.parametrize("line", CLI_CASES, ids=lambda line: line.split()[0])
def test_command_prints_expected_output(run, capsys, line):
    run(line)
    assert CLI_CASES[line] in capsys.readouterr().out


def test_parameter_override_applies_to_streaming_report(spark, run, output):
    run("movies-watch {csv}/movies {out} --reports of_year --set of_year.year=2019")
    assert read_output(spark, f"{output}/of_year").select(
        "year"
    ).distinct().collect() == [(2019,)]


def test_parameter_override_applies_to_batch_report(spark, run, output):
    run(
        "mortality-reports {csv}/mortality {out} --reports by_sex --set by_sex.sex=male"
    )
    assert read_output(spark, f"{output}/by_sex").select(
        "sex"
    ).distinct().collect() == [("male",)]


def test_ingested_table_can_be_read_as_stream(run, capsys):
    run("ingest movies {csv}/movies {out}/listings")
    run("movies-leaderboards {out}/listings {out}/boards")
    assert "|      10|" in capsys.readouterr().out


def test_topic_option_is_passed_to_source(run, capsys):
    run("console mortality {feed} total --topic-option maxFilesPerTrigger=1")
    assert re.findall(r"\| +(\d+)\|", capsys.readouterr().out) == ["200", "400", "600"]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("console movies {csv}/movies nothing", "unknown report nothing"),
        ("movies-watch {csv}/movies {out} --set of_year.month=3", "no parameter"),
        ("movies-watch {csv}/movies {out} --set of_year.year=soon", "bad value"),
        ("sql 'SELECT 1' --view a spreadsheet {out}", "unknown kind of view"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
