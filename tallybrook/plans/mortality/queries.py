"""Reports and models over the ``mortality`` table in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from tallybrook.ml.metrics import compute_regression_metrics
from tallybrook.operators.aggregates import count_rows
from tallybrook.operators.ranking import with_row_number
from tallybrook.plans.line_and_clusters import (
    cluster_samples,
    fit_and_predict_with_holdout,
    rank_test_rows,
)
from tallybrook.plans.mortality import models, reports
from tallybrook.plans.sql_models import fit_regression_from_sql
from tallybrook.sources.tables import read_table
from tallybrook.storage.workspace import create_scratch_folder

TRAINING_SET = """
    SELECT oneElementVec(people) AS features, cases AS label
    FROM (
        SELECT *, decimal_number(population) AS people, decimal_number(suicides_no) AS cases
        FROM mortality
    )
    WHERE country IS NOT NULL AND year IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
      AND people IS NOT NULL AND cases IS NOT NULL
"""


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mortality")


def count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records."""
    return count_rows(_read_records(spark, data_dir))


def by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for females."""
    return reports.by_sex(_read_records(spark, data_dir))


def by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for males aged 75 and over."""
    return reports.by_cohort(_read_records(spark, data_dir))


def peak_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record with the highest case count."""
    return reports.peak_row(_read_records(spark, data_dir))


def cohort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 2010 records for females aged 15 to 24 by ascending case count."""
    return reports.cohort_ascending(_read_records(spark, data_dir))


def country_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known cases of the Russian Federation."""
    return reports.country_total(_read_records(spark, data_dir))


def year_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases as a fraction of population for 2009."""
    return reports.year_fraction(_read_records(spark, data_dir))


def country_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases as a fraction of population for each country."""
    return reports.country_fraction(_read_records(spark, data_dir))


def country_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and population of complete records by country and year, numbered in key order."""
    totals = reports.country_year_totals(_read_records(spark, data_dir))
    return with_row_number(totals, ["country", "year"])


def rate_by_null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's rate under the three null policies."""
    return reports.rate_by_null_policy(_read_records(spark, data_dir))


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing measures and failed numeric casts per country."""
    return reports.cast_audit(_read_records(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records as labelled one-element feature vectors."""
    return models.build_feature_vectors(_read_records(spark, data_dir))


def regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cases from population and rank the 25% holdout set by descending case count."""
    return rank_test_rows(
        fit_and_predict_with_holdout(models.samples(_read_records(spark, data_dir)))
    )


def held_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for :func:`regression` on its training and test splits."""
    return compute_regression_metrics(
        fit_and_predict_with_holdout(models.samples(_read_records(spark, data_dir))),
        "split",
    )


def totals_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cases from population on the country-year totals, including the RMSE of the fit."""
    return models.fit_totals_regression(_read_records(spark, data_dir))


def clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two population clusters on complete records; return centroids, sizes and silhouette."""
    return cluster_samples(
        models.samples(_read_records(spark, data_dir)), create_scratch_folder(spark)
    )


def line_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of cases on population over complete records selected with SQL."""
    model = fit_regression_from_sql(
        spark, TRAINING_SET, {"mortality": _read_records(spark, data_dir)}
    )
    weight = get("weights", 0).alias("weight")
    return model.to_frame(spark).select("row_count", weight, "intercept", "rmse")
