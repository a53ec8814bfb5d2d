"""Batch and streaming jobs for movie listings.

A streaming job resumes when rerun with the same output folder. Without ``every`` it processes the
available data and returns; with a trigger interval such as ``"30 seconds"`` it keeps running.
"""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallybrook.ml.metrics import compute_regression_metrics
from tallybrook.operators.aggregates import summarize_reports
from tallybrook.operators.profiling import filter_columns_with_nulls
from tallybrook.operators.ranking import most_frequent
from tallybrook.operators.splitting import (
    get_train_test_sets,
    with_content_id,
    with_split,
)
from tallybrook.plans.movies import features
from tallybrook.plans.movies.models import (
    SEED,
    SPLIT_WEIGHTS,
    RatingModel,
    select_training_examples,
    fit_rating_model,
)
from tallybrook.plans.movies.reports import (
    CATALOGUE,
    LEADERBOARD_HISTORY,
    LIVE_REPORTS,
    TAG_SCORECARD,
    listed,
)
from tallybrook.session import run_concurrently
from tallybrook.sources import schemas
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.storage.tables import ResultTable, write_tables
from tallybrook.storage.versions import VersionedFolder
from tallybrook.storage.workspace import materialize, temporary_table
from tallybrook.streaming.reports import AppendReport, LiveReport
from tallybrook.streaming.runner import run_report, run_side_by_side

FREQUENT_LABELS = 20


@dataclass(frozen=True)
class ForestEvaluation:
    """The fitted model, all ``scored`` examples and the output ``tables`` keyed by name."""

    model: RatingModel
    scored: DataFrame
    tables: dict[str, DataFrame]


def watch_folder(
    files: CsvFolder,
    output: str,
    reports: Mapping[str, LiveReport] = LIVE_REPORTS,
    every: str | None = None,
) -> dict[str, DataFrame]:
    """Ingest each new CSV file once and update each of ``reports`` in ``output/<name>``.

    ``output/all`` is written even if not requested, because the other reports read from it.
    """
    downstream_reports = {
        name: report for name, report in reports.items() if name != "all"
    }
    source = files.stream(schemas.MOVIES)
    tables = run_side_by_side(
        source, downstream_reports, output, shared="all", every=every
    )
    return {name: listed(tables[name]) for name in reports}


def summarize(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary metric per live report, as a quick sanity check of a run."""
    metrics = {
        "all": count("*"),
        "of_year": count("*"),
        "like": count("*"),
        "first_match": count("*"),
        "lowest_rated": F.min("rating"),
        "highest_rated": F.max("rating"),
        "genre_count": F.max("nbr_drama_movies"),
        "rating_year_ratio": F.max("sum_rating_year"),
        "rating_sum": F.max("sum_rating"),
    }
    return summarize_reports(reports, metrics).drop("row_count")


def log_daily_leaderboards(
    movie_stream: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Write a snapshot of the cumulative top ten movies for each ingestion day."""
    return run_report(movie_stream, LEADERBOARD_HISTORY, output, every)


def upsert_catalogue(
    movie_stream: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest listing per id into ``target``. Late arrivals only increment the count."""
    return run_report(movie_stream, CATALOGUE, target, every)


def stream_tag_scorecard(
    movie_stream: DataFrame,
    target: str,
    min_rating: float = 8.0,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts, rating totals and highly rated share per tag and year in ``target``."""
    return run_report(
        movie_stream,
        TAG_SCORECARD.with_parameters(min_rating=min_rating),
        target,
        every,
    )


def write_feature_table(movies: DataFrame, target: str) -> DataFrame:
    """Write the labelled feature table to ``target`` and return it."""
    return ResultTable(movies.sparkSession, target).replace(
        features.build_feature_table(movies)
    )


def write_train_and_test(
    movies: DataFrame,
    target: str,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Write all ``movies`` to ``target``, partitioned by train/test split."""
    table = ResultTable(movies.sparkSession, target)
    return table.replace(with_split(movies, weights, seed), partition_by=["split"])


def evaluate_rating_forest(
    files: CsvFolder, output: str, seed: int = SEED
) -> ForestEvaluation:
    """Train and evaluate the rating model on an 80/20 train/test split of the CSV records.

    Writes the tables ``column_types``, ``null_counts``, ``test_predictions``,
    ``frequent_labels``, ``test_error``, ``model_summary`` and ``importances`` to ``output``.
    """
    with files.parsed_once(list(schemas.MOVIES)) as parsed:
        tasks = [
            partial(_write_profile, parsed.profile, output),
            partial(_evaluate_forest, parsed.records, output, seed),
        ]
        profile_tables, evaluation = run_concurrently(files.spark, tasks)
    return replace(evaluation, tables=profile_tables | evaluation.tables)


def _write_profile(profile: DataFrame, output: str) -> dict[str, DataFrame]:
    with temporary_table(profile) as stored_profile:
        column_types = stored_profile.drop("null_count")
        null_counts = filter_columns_with_nulls(stored_profile)
        return write_tables(
            {"column_types": column_types, "null_counts": null_counts}, output
        )


def _evaluate_forest(records: DataFrame, output: str, seed: int) -> ForestEvaluation:
    examples = features.with_integer_features(features.labelled(records))
    keyed_examples = with_content_id(examples.select("id", "label", *features.FEATURES))
    with temporary_table(with_split(keyed_examples, SPLIT_WEIGHTS, seed)) as split_df:
        train, _ = get_train_test_sets(split_df)
        model = fit_rating_model(train, seed)
        feature_array = vector_to_array("features").alias("features")
        scored = materialize(
            model.predict(split_df).select(
                "id", "label", "split", "prediction", feature_array
            )
        )

    _, test = get_train_test_sets(scored)
    results = {
        "test_predictions": test.drop("split"),
        "frequent_labels": most_frequent(test, "label", FREQUENT_LABELS),
        "test_error": compute_regression_metrics(test),
        "model_summary": model.summary(records.sparkSession),
        "importances": model.importances(records.sparkSession),
    }
    tables = write_tables(results, output)
    test_rmse = lit(tables["test_error"].first()["rmse"]).cast("double")
    return ForestEvaluation(
        model, scored.drop("features").withColumn("rmse", test_rmse), tables
    )


def predict_ratings(
    history: DataFrame,
    movie_stream: DataFrame,
    output: str,
    seed: int = SEED,
    every: str | None = None,
) -> DataFrame:
    """Append a predicted rating for each streamed movie with a genre to ``output/predictions``.

    The first run trains the model on ``history`` and saves it to ``output/model``. Later runs
    reuse the saved model, so identical movies get the same prediction regardless of arrival time.
    """
    spark = history.sparkSession
    model_path = posixpath.join(output, "model")
    if VersionedFolder(spark, model_path).version is None:
        with temporary_table(select_training_examples(history)) as train:
            fit_rating_model(train, seed).save(spark, model_path)
    model = RatingModel.load(spark, model_path)
    key_col = "row_id" if "row_id" in movie_stream.columns else "id"

    def score(movies: DataFrame) -> DataFrame:
        predictions = model.predict(features.with_numeric_features(movies))
        return predictions.select(key_col, "rating", "prediction")

    return run_report(
        movie_stream, AppendReport(score), posixpath.join(output, "predictions"), every
    )
