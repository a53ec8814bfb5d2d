"""Run user-supplied SQL against DataFrames registered as temporary views."""

import threading
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession

from tallybrook.functions.numbers import register_number_function
from tallybrook.functions.text import column
from tallybrook.functions.vectors import register_vector_function
from tallybrook.session import copy_session, bind_to_session

_view_registration_lock = threading.Lock()


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    strict: bool = False,
    vectors: Sequence[str] = (),
) -> DataFrame:
    """Register ``views`` as temporary views and run the Spark SQL ``query`` against them.

    The result is streaming if the query reads a streaming view. The views replace any temporary
    views with the same names and stay registered. The query may call ``oneElementVec``, and
    result columns listed in ``vectors`` are returned as Spark ML vectors for use in estimators.

    CSV values and message fields are strings. ``decimal_number(cell)`` parses them as the reports
    do, returning null for anything but a finite decimal number. Summing strings directly uses
    Spark's implicit cast, which also accepts 'NaN', 'Infinity' and '5d'. Invalid casts and
    division by zero return null, or raise errors if ``strict`` is set (ANSI mode).
    """
    with _view_registration_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        query_session = copy_session(
            spark, {"spark.sql.ansi.enabled": str(strict).lower()}
        )
    register_vector_function(query_session)
    register_number_function(query_session)
    result = bind_to_session(query_session.sql(query), spark)
    for name in vectors:
        if result.select(column(name)).schema[0].dataType != VectorUDT():
            result = result.withColumn(name, array_to_vector(column(name)))
    return result
