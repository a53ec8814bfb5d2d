"""Build feature vectors from numeric columns in Python or SQL."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array

ONE_ELEMENT_VECTOR = "oneElementVec"


def feature_vector(*features: Column) -> Column:
    """Assemble numeric columns into a dense Spark ML vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def register_vector_function(spark: SparkSession) -> None:
    """Let SQL text call ``oneElementVec(x)``, which gives ``[x]`` as an ``array<double>``.

    It is a SQL function, so Spark inlines it into the generated code. SQL has no name for Spark
    ML's vector type, so ``run_sql`` converts the columns that are named as its ``vectors``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {ONE_ELEMENT_VECTOR}(x DOUBLE) "
        "RETURNS ARRAY<DOUBLE> RETURN array(x)"
    )
