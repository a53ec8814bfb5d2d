"""Small tables of synthetic edge-case rows, each split across several files."""

import csv
import io
import json
import math
import random
from datetime import timedelta

from tallybrook.sources.tables import TABLES
from tests.support import NOON, add_to_table, make_message

ROW_COUNT = 600

# Two strings that sort in opposite orders by code point and by UTF-16 code unit.
_CODE_POINT_PAIR = ["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
_NOT_FINITE = [None, math.nan, math.inf]
_DIRTY_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "1,234",
    "1e999",
    " 12 ",
    "012",
    "1.2E+01",
    "-1",
    "0",
]

CELLS = {
    "mortality": {
        "country": [
            *["Russian Federation"] * 5,
            "russian federation",
            'A, "B"',
            "",
            None,
        ]
        + ["\xe9", "e\N{COMBINING ACUTE ACCENT}", *_CODE_POINT_PAIR],
        "year": [*["2009", "2010"] * 4, "2009.0", " 2010", "", None],
        "sex": [*["female", "male"] * 4, "Female", "male ", None],
        "age": [*["15-24 years", "75+ years"] * 4, "75+", None],
        "suicides_no": [*map(str, range(5, 120, 4)), "9", "100", *_DIRTY_VALUES],
        "population": [*(str(3**power) for power in range(5, 25)), *_DIRTY_VALUES],
    },
    "movies": {
        "id": ["m1", "m2", "an id of over twenty characters", None],
        "name": [
            "A",
            "a",
            " A",
            "The End",
            "Theory",
            "the",
            "",
            None,
            "A" * 30,
            *_CODE_POINT_PAIR,
        ],
        "rating": [*[1.0, 4.3, 7.9, 8.0, 9.1] * 12, *_NOT_FINITE[:2]],
        "metascore": [50.0, *_NOT_FINITE],
        "vote_count": [*[-2.7, 1.0, 2.9, 1e6] * 3, 3e9, *_NOT_FINITE],
        "genre": [
            *["Drama    ", "Action", "Action  ", "Action; Drama; Sci-Fi  "] * 3,
            " Drama",
        ]
        + ["drama", "Drama\t", "", None, *_CODE_POINT_PAIR],
        "gross": ["4.55", " 0.25", "$4.55M", *_DIRTY_VALUES],
        "year": [*[2019.0, 2020.0] * 4, 2020.5, *_NOT_FINITE],
    },
    "vehicles": {
        "make": [*["BMW"] * 8, "bmw", "BMW ", "", None, *"CDEFGHI", *_CODE_POINT_PAIR],
        "model": [*["One", "two"] * 5, None, *_CODE_POINT_PAIR],
        "vehicle_class": [*["Van, cargo", "Compact"] * 5, "COMPACT", "", None],
        "engine_size": [
            *[1.0, 1.4, 1.5, 2.0, 3.6, 50.0, 100.0, 100.5] * 4,
            *_NOT_FINITE,
        ],
        "cylinders": [*[3, 4, 4, 8] * 5, None],
        "transmission": [*["M6"] * 20, "", None],
        "fuel_type": [*["Z", "X"] * 6, "z", "Z ", None],
        "fuel_con_city": [*(tenths / 10 for tenths in range(50, 80)), *_NOT_FINITE],
        "fuel_con_hwy": [*[4.4, 6.9, 7.0, 9.0] * 8, -math.inf, *_NOT_FINITE],
        "fuel_con_comb": [*[5.1, 8.0, 13.3] * 10, *_NOT_FINITE],
        "fuel_con_comb_mpg": [*[35.0] * 40, *_NOT_FINITE],
        "co2_emission": [*range(100, 400, 5), None],
    },
}


def make_edge_case_cells(dataset, count=ROW_COUNT):
    """Sample rows from the values in ``CELLS``; every third row is the same valid baseline row."""
    random_choice = random.Random(dataset).choice
    column_values = CELLS[dataset].items()
    return [
        {
            column: random_choice(values) if i % 3 else values[0]
            for column, values in column_values
        }
        for i in range(count)
    ]


def make_edge_case_csv_lines(dataset):
    """Return the rows from :func:`make_edge_case_cells` as CSV lines, with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, CELLS[dataset])
    writer.writeheader()
    writer.writerows(make_edge_case_cells(dataset))
    return buffer.getvalue().splitlines()


def make_edge_case_rows():
    """Return rows for all four tables, keyed by name. IDs need 64 bits and are not time-ordered."""
    rng = random.Random(0)
    ids = rng.sample(range(-(2**40), 2**40), ROW_COUNT)
    timestamps = [NOON + timedelta(hours=rng.choice([-12, 0, 11, 12, 70])) for _ in ids]
    tables = {
        dataset: [
            {"row_id": row_id, **record, "landed_at": ts}
            for row_id, record, ts in zip(
                ids, make_edge_case_cells(dataset), timestamps, strict=True
            )
        ]
        for dataset in CELLS
    }
    boundary_delays = [timedelta(seconds=seconds) for seconds in (3599, 3600, 3601)]
    tables["mortality_messages"] = [
        make_message(
            row_id, _encode_message(record, rng), ts, ts + rng.choice(boundary_delays)
        )
        for row_id, record, ts in zip(
            ids, make_edge_case_cells("mortality"), timestamps, strict=True
        )
    ]
    return tables


def write_edge_case_tables(output_dir):
    for name, rows in make_edge_case_rows().items():
        for file_index in range(3):
            add_to_table(output_dir, name, rows[file_index::3])


def write_empty_tables(output_dir):
    for name in TABLES:
        add_to_table(output_dir, name, [])


def _encode_message(record, rng):
    """Encode a record as a message payload; about one in six is malformed or non-standard."""
    payload = json.dumps(record).encode()
    edge_cases = [
        None,
        b"",
        b"[]",
        b"42",
        payload[:-9],
        payload + b"!",
        payload.replace(b"sex", b"s\xffx"),
    ]
    edge_cases += [
        {**record, "year": 2009, "population": 70},
        {"note": record, "Country": "X"},
    ]
    edge_cases += [
        payload.replace(b"male", b"m\\u0061le").replace(b"n F", b"n\\u0020F")
    ]
    return rng.choice([*[payload] * 50, *edge_cases])
