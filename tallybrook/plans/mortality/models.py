"""Features and regression models for predicting cases from population."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybrook.functions.vectors import ONE_ELEMENT_VECTOR, register_vector_function
from tallybrook.ml.linear import LinearModel, fit_linear
from tallybrook.plans.line_and_clusters import fit_regression_on_totals
from tallybrook.plans.mortality.measures import (
    CASES,
    FIELDS,
    POPULATION,
    filter_complete_records,
)
from tallybrook.plans.mortality.reports import country_year_totals


def samples(records: DataFrame) -> DataFrame:
    """Return the complete records with population as ``feature`` and cases as ``label``."""
    complete_df = filter_complete_records(records)
    return complete_df.withColumns(
        {"feature": col(POPULATION), "label": col(CASES)}
    ).drop(*FIELDS)


def build_feature_vectors(records: DataFrame) -> DataFrame:
    """Return ``row_id``, a one-element ``features`` vector and ``label`` per complete record."""
    register_vector_function(records.sparkSession)
    return samples(records).selectExpr(
        "row_id", f"{ONE_ELEMENT_VECTOR}(feature) AS features", "label"
    )


def fit_cases_regression(records: DataFrame) -> LinearModel:
    """Fit a linear regression of cases on population over all complete records."""
    return fit_linear(filter_complete_records(records), [POPULATION], CASES)


def fit_totals_regression(records: DataFrame) -> DataFrame:
    """Fit a regression on country-year totals and return them with ``prediction`` and ``rmse``."""
    totals = country_year_totals(records).select("country", "year", POPULATION, CASES)
    return fit_regression_on_totals(totals, POPULATION, CASES)
