"""Numeric parsing and division that never fail a job on invalid input.

Spark's built-in casts raise on malformed strings in ANSI mode, and accept ``NaN``, ``1d`` or
``0x1p3`` in any mode. These expressions return null instead, regardless of the ANSI setting.
"""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_DIGITS = r"\A[0-9]{1,18}\z"


def decimal_number(text: Column, data_type: str = "double") -> Column:
    """Parse ``text`` as a finite ``double`` or ``float``, returning null if it is invalid.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
    """
    number = text.try_cast(data_type)
    validated = when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)
    if data_type == "float":
        return validated
    # Fast path: doubles mostly hold counts, and Spark parses plain digits much faster as integers.
    integer_value = text.try_cast("bigint").cast(data_type)
    return when(text.rlike(_PLAIN_DIGITS), integer_value).otherwise(validated)


def register_number_function(spark: SparkSession) -> None:
    """Register the SQL function ``decimal_number(text)``, which Spark inlines in generated code."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION decimal_number(text STRING) RETURNS DOUBLE RETURN "
        f"CASE WHEN text RLIKE r'{_DECIMAL}' AND abs(try_cast(text AS DOUBLE)) < double('inf') "
        "THEN try_cast(text AS DOUBLE) END"
    )


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed digits as an integer; return null on overflow or any other input."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return (number > -math.inf) & (number < math.inf)


def finite_double(number: Column) -> Column:
    """Cast ``number`` to double, returning null if it is NaN or infinite."""
    return when(is_finite(number), number.cast("double"))


def ratio(
    numerator: Column, denominator: Column, scale: int = 1, digits: int | None = None
) -> Column:
    """Return ``scale * numerator / denominator``, or null if the denominator is zero.

    If ``digits`` is set, the result is rounded half away from zero to that many decimal places.
    """
    quotient = try_divide(numerator * scale, denominator)
    return quotient if digits is None else F.round(quotient, digits)
