"""Data quality checks on the mortality feed. They take raw messages with payload and timestamps."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    lit,
    timestamp_add,
    to_date,
    when,
)

from tallybrook.functions.numbers import decimal_number
from tallybrook.operators.json_messages import decode_messages
from tallybrook.operators.screening import VERDICT, QuarantineSplitter
from tallybrook.plans.mortality.measures import CASES, FIELDS, MEASURES
from tallybrook.streaming.reports import AppendReport, UpsertReport

MESSAGE_SPLITTER = QuarantineSplitter(
    accepted_columns=("message_id", *FIELDS),
    quarantined_columns=("message_id", "shard", "shard_offset", "value", "reason"),
)


def judge_messages(messages: DataFrame) -> DataFrame:
    """Flag messages that the reports would silently read as nulls, with the first failure reason.

    The reasons are 'unreadable', 'missing_field' and 'bad_number'. Producers encode blank cells
    as empty strings, so these are valid. Extra fields are also allowed.
    """
    missing_field_checks = (col(name).isNull() for name in FIELDS)
    bad_number_checks = (
        (col(name) != "") & decimal_number(col(name)).isNull() for name in MEASURES
    )
    reason = (
        when(~col("readable"), "unreadable")
        .when(reduce(or_, missing_field_checks), "missing_field")
        .when(reduce(or_, bad_number_checks), "bad_number")
    )
    return MESSAGE_SPLITTER.mark(
        decode_messages(messages, FIELDS).withColumn("reason", reason)
    )


def hourly_health(messages: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Count messages per hour of ``sent_at``: total, unreadable, missing cases and late."""
    readable = col("readable")
    deadline = timestamp_add("MINUTE", lit(late_after_minutes), "sent_at")
    return (
        decode_messages(messages, [CASES])
        .groupBy(to_date("sent_at").alias("day"), hour("sent_at").alias("hour"))
        .agg(
            count("*").alias("messages"),
            count_if(~readable).alias("unreadable"),
            count_if(readable & decimal_number(col(CASES)).isNull()).alias(
                "without_cases"
            ),
            count_if(col("received_at") > deadline).alias("late"),
        )
    )


VALIDATED_MESSAGES = AppendReport(judge_messages, partition_by=[VERDICT])
FEED_HEALTH = UpsertReport(hourly_health, ["day", "hour"])
