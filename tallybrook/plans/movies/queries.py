"""Report and model queries on the stored ``movies`` table. Live reports run to completion."""

from pyspark.sql import DataFrame, SparkSession

from tallybrook.ml.forest import NUM_BINS
from tallybrook.operators import profiling
from tallybrook.operators.ranking import most_frequent
from tallybrook.plans.movies import features, jobs, models
from tallybrook.plans.movies.reports import LIVE_REPORTS, TITLES_PER_GENRE, listed
from tallybrook.sources import schemas
from tallybrook.sources.tables import read_table, stream_table
from tallybrook.storage.workspace import create_scratch_folder
from tallybrook.streaming.reports import LiveReport
from tallybrook.streaming.runner import run_report_once


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _stream_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "movies")


def _run(spark: SparkSession, data_dir: str, report: LiveReport) -> DataFrame:
    return run_report_once(_stream_movies(spark, data_dir), report)


def of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies from 2020."""
    return _run(spark, data_dir, LIVE_REPORTS["of_year"])


def like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose name starts with a capital A."""
    return _run(spark, data_dir, LIVE_REPORTS["like"])


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest ingested action movie whose name starts with 'The'."""
    return _run(spark, data_dir, LIVE_REPORTS["first_match"])


def lowest_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-rated movie, with null ratings sorted first."""
    return _run(spark, data_dir, LIVE_REPORTS["lowest_rated"])


def highest_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and rating of the highest-rated movie."""
    return _run(spark, data_dir, LIVE_REPORTS["highest_rated"])


def genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies whose only genre is drama."""
    return _run(spark, data_dir, LIVE_REPORTS["genre_count"])


def rating_year_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sum(rating) / sum(year)`` for action movies from 2020 rated 8 or higher."""
    return _run(spark, data_dir, LIVE_REPORTS["rating_year_ratio"])


def rating_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summed rating of the movies of 2019 with the genre 'Action; Drama; Sci-Fi'."""
    return _run(spark, data_dir, LIVE_REPORTS["rating_sum"])


def distinct_names_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and approximate distinct title count per genre."""
    return _run(spark, data_dir, TITLES_PER_GENRE)


def leaderboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the cumulative top ten movies for each ingestion day."""
    return jobs.log_daily_leaderboards(
        _stream_movies(spark, data_dir), create_scratch_folder(spark)
    )


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing and the listing count for each movie id."""
    return jobs.upsert_catalogue(
        _stream_movies(spark, data_dir), create_scratch_folder(spark)
    )


def tag_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing count, rating sum and percentage rated 8 or higher per genre tag and year."""
    return jobs.stream_tag_scorecard(
        _stream_movies(spark, data_dir), create_scratch_folder(spark)
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the column types and return the first 20 movies with long strings truncated."""
    table_preview = profiling.preview(
        listed(_read_movies(spark, data_dir)), key="row_id"
    )
    print(table_preview.describe_columns())
    return table_preview.rows


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each movie column that contains nulls."""
    return profiling.null_profile(_read_movies(spark, data_dir).select(*schemas.MOVIES))


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre index, where 0 is the most frequent genre."""
    return features.index_genres(_read_movies(spark, data_dir))


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rating, vote count, gross and year values with the column means."""
    return features.impute_with_means(_read_movies(spark, data_dir))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing vote count and gross values with the approximate column medians."""
    return features.impute_with_medians(_read_movies(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and four features of every movie eligible for training."""
    return jobs.write_feature_table(
        _read_movies(spark, data_dir), create_scratch_folder(spark)
    )


def feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantile bin boundaries for each numeric feature, as tree split candidates."""
    numeric_df = features.with_numeric_features(_read_movies(spark, data_dir))
    return profiling.compute_quantile_cuts(
        numeric_df.select(*features.NUMERIC_FEATURES), NUM_BINS
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each movie to the training set (80%) or the test set (20%)."""
    split_df = jobs.write_train_and_test(
        _read_movies(spark, data_dir), create_scratch_folder(spark)
    )
    return split_df.select("row_id", "split")


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent ratings among the movies eligible for training."""
    return most_frequent(
        features.labelled(_read_movies(spark, data_dir)), "label", jobs.FREQUENT_LABELS
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the random forest rating model."""
    return models.feature_importance(_read_movies(spark, data_dir))


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rating forests of depth 3, 5 and 8 using 3-fold cross-validation."""
    return models.cross_validate(_read_movies(spark, data_dir))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to predict a rating for each streamed movie that has a genre."""
    movie_stream = _stream_movies(spark, data_dir)
    return jobs.predict_ratings(
        _read_movies(spark, data_dir), movie_stream, create_scratch_folder(spark)
    )
