"""Reports and models on the ``vehicles`` table. Streaming reports return their final result."""

from pyspark.sql import DataFrame, SparkSession

from tallybrook.ml.metrics import compute_regression_metrics
from tallybrook.operators.ranking import with_row_number
from tallybrook.operators.views import run_sql
from tallybrook.plans.line_and_clusters import (
    cluster_samples,
    fit_and_predict_with_holdout,
    rank_test_rows,
)
from tallybrook.plans.vehicles import jobs, models, reports
from tallybrook.sources.tables import read_table, stream_table
from tallybrook.storage.workspace import create_scratch_folder
from tallybrook.streaming.reports import OverwriteReport, unchanged
from tallybrook.streaming.runner import run_report_once

PREMIUM_FUEL_MAKES = """
    SELECT `Make` AS make, COUNT(*) AS total
    FROM `co2emission`
    WHERE `Fuel_Type` == 'Z'
    GROUP BY `Make`
    ORDER BY total DESC, make ASC NULLS FIRST
    LIMIT (10)
"""


def _read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles")


def _run(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    return run_report_once(
        stream_table(spark, data_dir, "vehicles"), reports.LIVE_REPORTS[report]
    )


def count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all vehicle records."""
    return _run(spark, data_dir, "total")


def small_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten vehicles with an engine size under 1.5 litres."""
    return _run(spark, data_dir, "small_engines")


def by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten vehicles that use premium petrol."""
    return _run(spark, data_dir, "by_fuel")


def lowest_emission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten BMW vehicles with the lowest CO2 emissions."""
    return _run(spark, data_dir, "lowest_emission")


def city_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten least frequent city fuel consumption values under 7 litres."""
    return _run(spark, data_dir, "city_frequency")


def highway_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten least frequent highway fuel consumption values under 7 litres."""
    return _run(spark, data_dir, "highway_frequency")


def cylinder_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count four-cylinder vehicles."""
    return _run(spark, data_dir, "cylinder_count")


def engine_range_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by engine size, for sizes from 50 to 100."""
    return _run(spark, data_dir, "engine_range_count")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with no missing values as model input and return them."""
    return jobs.write_complete_rows(
        _read_vehicles(spark, data_dir), create_scratch_folder(spark)
    )


def make_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cylinders and engine size by make and class, adding row numbers in key order."""
    totals_df = reports.make_class_totals(_read_vehicles(spark, data_dir))
    return with_row_number(totals_df, ["make", "vehicle_class"])


def premium_fuel_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten makes with the most premium-fuel vehicles, using a batch SQL query."""
    return run_sql(
        spark, PREMIUM_FUEL_MAKES, {"Co2Emission": _read_vehicles(spark, data_dir)}
    )


def premium_fuel_makes_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL as :func:`premium_fuel_makes` as a streaming query."""
    views = {"Co2Emission": stream_table(spark, data_dir, "vehicles")}
    return run_report_once(
        run_sql(spark, PREMIUM_FUEL_MAKES, views), OverwriteReport(unchanged)
    )


def regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cylinders from engine size and rank the 25% holdout set in descending order."""
    return rank_test_rows(
        fit_and_predict_with_holdout(models.samples(_read_vehicles(spark, data_dir)))
    )


def held_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for :func:`regression` on the training and test splits."""
    return compute_regression_metrics(
        fit_and_predict_with_holdout(models.samples(_read_vehicles(spark, data_dir))),
        "split",
    )


def totals_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cylinders from engine size on the make-class totals and report the fit error."""
    return models.fit_totals_regression(_read_vehicles(spark, data_dir))


def co2_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of emissions on engine size, cylinders and combined consumption."""
    return models.fit_co2_regression(_read_vehicles(spark, data_dir))


def clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete records by engine size (k=2) and return centres, sizes and silhouette."""
    return cluster_samples(
        models.samples(_read_vehicles(spark, data_dir)), create_scratch_folder(spark)
    )


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster by engine size for k from 2 to 5 and return the silhouette score for each k."""
    return models.sweep_cluster_counts(_read_vehicles(spark, data_dir))


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster by engine size, cylinders and consumption (k=4); return centres and silhouettes."""
    return models.cluster_by_profile(_read_vehicles(spark, data_dir))


def class_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette of the vehicle classes on engine and fuel consumption features."""
    return models.compute_class_silhouette(_read_vehicles(spark, data_dir))
