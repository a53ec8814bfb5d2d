"""Tests for batch and streaming mortality jobs, using synthetic records and hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from tallybrook.plans.live import jobs as live
from tallybrook.plans.live.queries import cohort_rates_by_sql
from tallybrook.plans.live.reports import LIVE_REPORTS, DEDUPLICATED_PERCENTAGE
from tallybrook.plans.mortality import jobs
from tallybrook.plans.mortality.measures import FIELDS
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.sources.topics import FolderTopic
from tallybrook.storage.tables import read_output
from tests.support import (
    NOON,
    add_csv_file,
    add_parquet_file,
    add_to_table,
    assert_rows_equal,
    wait_until,
    uncommit_last_batch,
    in_background,
    make_message,
    make_mortality_record,
)

CSV_HEADER = ",".join(FIELDS)
CSV_LINES = [
    "A,2009,female,15-24 years,9,1000",
    "A,2009,male,75+ years,100,1000",
    "A,2009,male,75+ years,,500",
    "A,2009,female,75+ years, 11 ,n/a",
    '"Île, ""B""",2010,female,15-24 years,10,0',
    '"Île, ""B""",2010,female,15-24 years,2,0',
]
EXPECTED_RATES = [("A", 120.0, 2500.0, 4.8), ('Île, "B"', 12.0, 0.0, None)]


@pytest.fixture
def files(spark, tmp_path):
    add_csv_file(tmp_path / "inbox", CSV_HEADER, *CSV_LINES[:3])
    add_csv_file(tmp_path / "inbox", CSV_HEADER, *CSV_LINES[3:])
    return CsvFolder(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def send(tmp_path):
    return lambda *messages: add_parquet_file(
        tmp_path / "topic", messages, schemas.MESSAGES
    )


def test_writes_all_eight_reports_and_overwrites_on_rerun(spark, files, output):
    jobs.write_reports(files, output)
    reports = jobs.write_reports(files, output)

    assert_rows_equal(
        jobs.summarize(reports),
        [
            ("total", 1, 6.0),
            ("by_sex", 4, 32.0),
            ("by_cohort", 2, 100.0),
            ("peak_row", 1, 100.0),
            ("cohort_ascending", 2, 12.0),
            ("country_total", 0, None),
            ("year_fraction", 1, 120 / 2000),
            ("country_fraction", 2, 109 / 2000),
        ],
    )
    ascending_df = read_output(spark, f"{output}/cohort_ascending")
    assert ascending_df.select("position", "suicides_no").collect() == [
        (1, 2.0),
        (2, 10.0),
    ]


def test_load_table_is_idempotent(files, output):
    jobs.load_table(files, output)
    measures_df = (
        jobs.load_table(files, output).filter("country = 'A'").select(*FIELDS[4:])
    )
    assert_rows_equal(
        measures_df, [(9.0, 1000.0), (100.0, 1000.0), (None, 500.0), (11.0, None)]
    )


def test_publishes_each_record_as_six_raw_string_fields(files, topic):
    live.publish_records(files, topic)
    payloads = [json.loads(row["value"]) for row in topic.read().collect()]
    assert all(tuple(payload) == FIELDS for payload in payloads)
    assert_rows_equal(
        [payload.values() for payload in payloads], files.read_text(FIELDS).fillna("")
    )


def test_pipeline_processes_files_exactly_once_and_includes_existing_messages(
    files, topic, send, output, tmp_path
):
    send(make_message(1, make_mortality_record("earlier")))
    live.csv_to_live_rate(files, topic, output)
    uncommit_last_batch(output)
    add_csv_file(tmp_path / "inbox", CSV_HEADER, ",2009,,,5,")
    expected = [*EXPECTED_RATES, ("earlier", 1.0, 100.0, 1.0), ("", 5.0, None, None)]
    assert_rows_equal(live.csv_to_live_rate(files, topic, output), expected)


def test_pipeline_runs_with_processing_time_trigger(spark, files, topic, output):
    with in_background(
        spark, lambda: live.csv_to_live_rate(files, topic, output, "0.2 seconds")
    ):
        wait_until(
            lambda: sorted(read_output(spark, f"{output}/rates").collect())
            == EXPECTED_RATES
        )


def test_republishing_affects_only_non_deduplicated_report(files, topic, output):
    reports = {
        "plain": LIVE_REPORTS["country_percentage"],
        "safe": DEDUPLICATED_PERCENTAGE,
    }
    for _ in range(2):
        live.publish_records(files, topic)
        tables = live.stream_reports(topic, output, reports)
    assert_rows_equal(tables["safe"].drop("record_count"), EXPECTED_RATES)
    assert_rows_equal(tables["plain"].select("sum_cases"), [(240.0,), (24.0,)])


def test_backfill_is_applied_once_and_groups_empty_countries_with_null(
    files, topic, send, output
):
    history_df = files.read_text(FIELDS)
    topic.create()
    assert_rows_equal(
        live.backfill_then_stream(history_df, topic, output).drop("row_count"),
        EXPECTED_RATES,
    )
    send(
        make_message(1, make_mortality_record("A", "10", "100")),
        make_message(2, make_mortality_record("")),
    )
    live.backfill_then_stream(history_df, topic, output)
    uncommit_last_batch(output)
    send(make_message(3, None))
    assert_rows_equal(
        live.backfill_then_stream(history_df, topic, output),
        [
            ("A", 5, 130.0, 2600.0, 5.0),
            ('Île, "B"', 2, 12.0, 0.0, None),
            (None, 2, 1.0, 100.0, 1.0),
        ],
    )


def test_accepts_valid_messages_and_quarantines_invalid_with_raw_payload(
    topic, send, output
):
    # The malformed messages are synthetic.
    send(
        make_message(1, make_mortality_record(cases="", note="extra")),
        make_message(2, b"\xff{"),
    )
    live.validate_messages(topic, output)
    uncommit_last_batch(output)
    send(
        make_message(3, make_mortality_record(None, " ")),
        make_message(4, make_mortality_record(population=" ")),
    )
    result = live.validate_messages(topic, output)

    assert_rows_equal(
        result.accepted, [(1, "A", "2009", "female", "15-24 years", "", "100")]
    )
    expected_reasons = [(2, "unreadable"), (3, "missing_field"), (4, "bad_number")]
    assert_rows_equal(
        result.quarantined.select("message_id", "reason"), expected_reasons
    )
    assert result.quarantined.filter("message_id = 2").first()["value"] == b"\xff{"


def test_late_message_updates_its_event_time_hour(topic, send, output):
    next_year = NOON + timedelta(days=365)
    send(
        make_message(1, make_mortality_record()),
        make_message(2, None, sent_at=next_year),
    )
    live.monitor_feed(topic, output)
    send(make_message(3, make_mortality_record(cases="n/a"), received_at=next_year))
    expected = [(date(2024, 3, 4), 12, 2, 0, 1, 1), (date(2025, 3, 4), 12, 1, 1, 0, 0)]
    assert_rows_equal(live.monitor_feed(topic, output), expected)


def test_daily_log_has_one_row_per_updated_country_per_day(topic, send, output):
    send(
        make_message(1, make_mortality_record("A")),
        make_message(2, make_mortality_record("B")),
    )
    live.log_daily_percentages(topic, output)
    uncommit_last_batch(output)
    send(
        make_message(
            3,
            make_mortality_record("A", "", ""),
            received_at=NOON + timedelta(hours=12),
        )
    )

    expected_keys = [
        (date(2024, 3, 4), "A"),
        (date(2024, 3, 4), "B"),
        (date(2024, 3, 5), "A"),
    ]
    expected = [(day, country, 1.0, 100.0, 1.0) for day, country in expected_keys]
    assert_rows_equal(live.log_daily_percentages(topic, output), expected)


def test_late_messages_update_logged_day_and_subsequent_days(topic, send, output):
    def make_message_for_day(day, country, cases):
        return make_message(
            day, make_mortality_record(country, cases), NOON + timedelta(days=day - 4)
        )

    send(make_message_for_day(3, "A", "2"), make_message_for_day(4, "A", "1"))
    live.log_daily_percentages(topic, output)
    send(
        make_message_for_day(4, "A", "10"),
        make_message_for_day(4, "B", "7"),
        make_message_for_day(5, "A", "100"),
    )
    live.log_daily_percentages(topic, output)
    uncommit_last_batch(output)
    send(make_message_for_day(3, "B", "1"))

    expected = [
        *(
            (3, "A", 2.0, 100.0, 2.0),
            (4, "A", 13.0, 300.0, 4.3),
            (5, "A", 113.0, 400.0, 28.3),
        ),
        *((3, "B", 1.0, 100.0, 1.0), (4, "B", 8.0, 200.0, 4.0)),
    ]
    for folder in (output, f"{output}-fresh"):
        log_df = live.log_daily_percentages(topic, folder)
        assert_rows_equal(
            log_df, [(date(2024, 3, day), *values) for day, *values in expected]
        )


def test_cohort_rates_sql_counts_all_messages_and_sums_only_valid_decimals(
    spark, tmp_path
):
    raw_values = [
        " 12 ",
        "12.0",
        "-1",
        "3.15E+04",
        "NaN",
        "5d",
        "Infinity",
        "1e999",
        "",
    ]
    messages = [
        make_message(n, make_mortality_record(cases=value))
        for n, value in enumerate(raw_values)
    ]
    add_to_table(tmp_path, "mortality_messages", [*messages, make_message(99, None)])
    expected = [
        ("female", "15-24 years", 9, 31_523 * 100_000 / 900),
        (None, None, 1, None),
    ]
    assert_rows_equal(cohort_rates_by_sql(spark, str(tmp_path)), expected)


def test_predict_cases_reuses_saved_regression_model(files, topic, send, output):
    history_df = files.read_text(FIELDS)
    send(make_message(1, make_mortality_record(population="2000")))
    send(make_message(2, make_mortality_record(population="")))
    live.predict_cases(history_df, topic, output)
    uncommit_last_batch(output)
    send(make_message(3, make_mortality_record(cases="", population="0")))
    predictions_df = live.predict_cases(history_df.limit(0), topic, output)
    assert_rows_equal(predictions_df, [(1, 2000.0, 1.0, 103.0), (3, 0.0, None, 6.0)])
