"""Schemas of the three datasets, with columns in CSV file order."""

from collections.abc import Mapping

type Columns = Mapping[str, str]

MORTALITY: Columns = {
    "country": "string",
    "year": "string",
    "sex": "string",
    "age": "string",
    "suicides_no": "double",
    "population": "double",
}

MOVIES: Columns = {
    "id": "string",
    "name": "string",
    "rating": "float",
    "metascore": "float",
    "vote_count": "float",
    "genre": "string",
    "gross": "string",
    "year": "float",
}

VEHICLES: Columns = {
    "make": "string",
    "model": "string",
    "vehicle_class": "string",
    "engine_size": "float",
    "cylinders": "int",
    "transmission": "string",
    "fuel_type": "string",
    "fuel_con_city": "float",
    "fuel_con_hwy": "float",
    "fuel_con_comb": "float",
    "fuel_con_comb_mpg": "float",
    "co2_emission": "int",
}

# Message schema shared by all topics: ID, shard, offset, timestamps and binary payload.
MESSAGES: Columns = {
    "message_id": "bigint",
    "shard": "int",
    "shard_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "value": "binary",
}


def to_string_schema(schema: Columns) -> Columns:
    """Return a copy of ``schema`` with every column typed as string."""
    return dict.fromkeys(schema, "string")


def to_ddl(schema: Columns) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in schema.items()
    )
