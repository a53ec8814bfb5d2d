"""Feature engineering for the movie rating model.

The features are genre, vote count, gross and year. The rating is used only as the label, and the
critics' score is excluded because it is a close proxy for the label.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from tallybrook.functions.numbers import finite_double
from tallybrook.ml.indexing import CategoryIndex
from tallybrook.operators.cleaning import drop_missing, drop_non_finite, parse_columns
from tallybrook.operators.profiling import coalesce_for_sketches
from tallybrook.session import run_concurrently

NUMERIC_FEATURES = ("vote_count", "gross", "year")
FEATURES = ("genre", *NUMERIC_FEATURES)

_INTEGER_FEATURES = ("vote_count", "year")
_MOST_FREQUENT = 0
_MEDIAN_RELATIVE_ERROR = 0.0001


@dataclass(frozen=True)
class FeaturePipeline:
    """A fitted, reusable pipeline for genre indexing, mean imputation and vector assembly."""

    genres: CategoryIndex
    filling: PipelineModel

    @classmethod
    def fit(cls, movies: DataFrame) -> Self:
        """Fit the pipeline on ``movies``.

        Each numeric feature must have a numeric type and at least one non-missing value.
        """
        imputer = _build_imputer(NUMERIC_FEATURES)
        input_cols = ["genre_index", *imputer.getOutputCols()]
        pipeline = Pipeline(
            stages=[
                imputer,
                VectorAssembler(inputCols=input_cols, outputCol="features"),
            ]
        )
        fit_tasks = [
            partial(CategoryIndex.fit, movies, "genre"),
            partial(pipeline.fit, movies),
        ]
        return cls(*run_concurrently(movies.sparkSession, fit_tasks))

    def transform(self, movies: DataFrame) -> DataFrame:
        """Add ``features`` to the movies that have a genre. Supports streaming input.

        Unseen genres are treated as missing values and imputed with the most frequent genre.
        """
        indexed = self.genres.transform(movies, unseen=_MOST_FREQUENT)
        return self.filling.transform(indexed).select(*movies.columns, "features")

    def save(self, path: str) -> None:
        self.genres.save(posixpath.join(path, "genres"))
        self.filling.save(posixpath.join(path, "filling"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        genres = CategoryIndex.load(spark, posixpath.join(path, "genres"))
        return cls(genres, PipelineModel.load(posixpath.join(path, "filling")))


def drop_missing_genre(movies: DataFrame) -> DataFrame:
    """Drop movies with a missing genre."""
    return drop_missing(movies, ["genre"])


def labelled(movies: DataFrame) -> DataFrame:
    """Keep movies with a genre and a finite rating, and add the rating as ``label``."""
    rated = drop_non_finite(
        parse_columns(movies, {"rating": "double"}), ["genre", "rating"]
    )
    return rated.withColumn("label", col("rating").cast("double"))


def with_numeric_features(movies: DataFrame) -> DataFrame:
    """Cast vote count, gross and year to double. Unparseable or non-finite values become null."""
    parsed = parse_columns(movies, dict.fromkeys(NUMERIC_FEATURES, "double"))
    return parsed.withColumns(
        {name: finite_double(col(name)) for name in NUMERIC_FEATURES}
    )


def with_integer_features(movies: DataFrame) -> DataFrame:
    """Apply :func:`with_numeric_features`, then truncate vote count and year to 32-bit integers."""
    int_cols = {name: col(name).try_cast("int") for name in _INTEGER_FEATURES}
    return with_numeric_features(movies).withColumns(int_cols)


def index_genres(movies: DataFrame) -> DataFrame:
    """Index exact genre strings from 0 by descending frequency, dropping movies with no genre."""
    return CategoryIndex.fit(movies, "genre").transform(
        movies.select("row_id", "genre")
    )


def impute_with_means(movies: DataFrame) -> DataFrame:
    """Return mean-imputed rating, vote count, gross and year for movies with a genre.

    The vote count and year means are truncated to integers to match their column types.
    """
    numeric_df = with_integer_features(drop_missing_genre(movies)).withColumn(
        "label", col("rating").cast("double")
    )
    imputer_model = _build_imputer(["label", *NUMERIC_FEATURES]).fit(numeric_df)
    return imputer_model.transform(numeric_df).select(
        "row_id", *imputer_model.getOutputCols()
    )


def impute_with_medians(movies: DataFrame) -> DataFrame:
    """Impute vote count and gross with their approximate medians for movies with a genre.

    Both distributions are heavy-tailed, so the mean is far above a typical value.
    """
    vote_count = nanvl(col("vote_count").cast("double"), lit(None)).alias("vote_count")
    numeric_df = parse_columns(drop_missing_genre(movies), {"gross": "double"}).select(
        "row_id", vote_count, "gross"
    )
    imputer_model = _build_imputer(["vote_count", "gross"], "median").fit(
        coalesce_for_sketches(numeric_df)
    )
    return imputer_model.transform(numeric_df)


def build_feature_table(movies: DataFrame) -> DataFrame:
    """Return ``row_id``, ``label`` and the four ``features`` for each labelled movie."""
    examples = with_integer_features(labelled(movies))
    features_df = FeaturePipeline.fit(examples).transform(examples)
    return features_df.select(
        "row_id", "label", vector_to_array("features").alias("features")
    )


def _build_imputer(columns: Sequence[str], strategy: str = "mean") -> Imputer:
    return Imputer(
        inputCols=list(columns),
        outputCols=[f"{name}_imputed" for name in columns],
        strategy=strategy,
        relativeError=_MEDIAN_RELATIVE_ERROR,
    )
