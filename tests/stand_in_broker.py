"""A fake Spark data source with the options and columns of the Kafka connector, for tests.

Options and written rows are recorded as JSON files in the directory set by the ``notes``
option. Streaming reads replay those rows, or three sample messages if none were written.
Batch reads always return the sample messages.
"""

import json
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

SENT_AT = datetime(2024, 3, 4, 23, 30, tzinfo=UTC)
RECORDS = [
    (
        None,
        b'{"country": "A", "suicides_no": "3", "population": "200"}',
        0,
        0,
        SENT_AT,
        None,
    ),
    (
        None,
        b'{"country": "A", "suicides_no": "1", "population": ""}',
        1,
        0,
        SENT_AT,
        None,
    ),
    (None, None, 1, 1, SENT_AT, None),
]


class FakeBroker(DataSource):
    @classmethod
    def name(cls):
        return "stand_in_broker"

    def schema(self):
        return (
            "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
            "headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        return self._noted(_Reader())

    def simpleStreamReader(self, schema):
        return self._noted(
            _StreamReader(self.options["startingOffsets"], self.options["notes"])
        )

    def writer(self, schema, overwrite):
        return self._noted(_Writer(self.options["notes"]))

    def _noted(self, reader_or_writer):
        Path(self.options["notes"], "options.json").write_text(
            json.dumps(dict(self.options))
        )
        return reader_or_writer


class _Reader(DataSourceReader):
    def read(self, partition):
        return iter(RECORDS)


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, start, notes):
        files = sorted(Path(notes).glob("sent-*"))
        sent_rows = [row for file in files for row in json.loads(file.read_text())]
        self.records = [
            (
                None,
                row["value"].encode(),
                0,
                offset,
                SENT_AT,
                [(k, v.encode()) for k, v in row["headers"]],
            )
            for offset, row in enumerate(sent_rows)
        ] or RECORDS
        self.first = 0 if start == "earliest" else len(self.records)

    def initialOffset(self):
        return {"next": self.first}

    def read(self, start):
        return iter(self.records[start["next"] :]), {"next": len(self.records)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records[start["next"] : end["next"]])


class _Writer(DataSourceWriter):
    def __init__(self, notes):
        self.notes = notes

    def write(self, iterator):
        rows_json = json.dumps(
            [row.asDict() for row in iterator], default=lambda value: value.decode()
        )
        Path(self.notes, f"sent-{time.time_ns()}-{uuid.uuid4().hex}.json").write_text(
            rows_json
        )
        return WriterCommitMessage()
