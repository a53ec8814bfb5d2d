"""Random forest regression model for movie ratings.

Training examples are rows with ``row_id``, ``label``, a genre and the numeric features.
"""

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from statistics import fmean
from typing import Self

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from tallybrook.functions.literals import literal_table
from tallybrook.ml.forest import (
    MAX_DEPTH,
    fit_forest,
    max_concurrent_forests,
    predict_at_depths,
    training_set,
)
from tallybrook.ml.metrics import rmse
from tallybrook.operators.splitting import with_content_id, with_fold
from tallybrook.plans.movies.features import (
    FEATURES,
    FeaturePipeline,
    labelled,
    with_numeric_features,
)
from tallybrook.session import run_concurrently
from tallybrook.storage.files import SharedPath
from tallybrook.storage.versions import VersionedFolder
from tallybrook.storage.workspace import temporary_table

SEED = 11
SPLIT_WEIGHTS = (0.8, 0.2)

_LABEL_RANGE_FILE = "label_range.json"


@dataclass(frozen=True)
class RatingModel:
    """A fitted feature pipeline, the forest trained on its output and the training label range."""

    preparation: FeaturePipeline
    forest: RandomForestRegressionModel
    label_range: tuple[float, float]

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add ``features`` and ``prediction`` to movies with a genre. Supports streaming input."""
        return self.predict_prepared(self.preparation.transform(movies))

    def predict_prepared(self, features_df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``features``, clipped to the training label range.

        A raw prediction falls outside that range only if a tree had an empty bootstrap sample.
        """
        return self.forest.transform(features_df).withColumn(
            "prediction", self._bounded("prediction")
        )

    def predict_at_depths(
        self, movies: DataFrame, depths: Mapping[str, int]
    ) -> DataFrame:
        """Like :meth:`predict`, with one column per named depth, up to the forest's max depth."""
        scored = predict_at_depths(
            self.forest, self.preparation.transform(movies), depths
        )
        return scored.withColumns({name: self._bounded(name) for name in depths})

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance: its share of the splits' squared error reduction."""
        importances = zip(
            FEATURES, self.forest.featureImportances.toArray().tolist(), strict=True
        )
        rows = [
            {"feature": feature, "importance": importance}
            for feature, importance in importances
        ]
        return literal_table(spark, rows, "feature string, importance double")

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return a single row of model size statistics."""
        stats = {
            "trees": self.forest.getNumTrees,
            "max_depth": self.forest.getMaxDepth(),
            "nodes": self.forest.totalNumNodes,
            "bins": self.forest.getMaxBins(),
            "features": self.forest.numFeatures,
            "genres": self.preparation.genres.size,
        }
        return literal_table(spark, [stats], ", ".join(f"{name} int" for name in stats))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``."""

        def write_version(folder: str) -> None:
            save_tasks = [
                partial(self.preparation.save, posixpath.join(folder, "preparation")),
                partial(self.forest.save, posixpath.join(folder, "forest")),
            ]
            run_concurrently(spark, save_tasks)
            label_range_json = json.dumps(self.label_range).encode()
            (SharedPath(spark, folder) / _LABEL_RANGE_FILE).create_file(
                label_range_json
            )

        VersionedFolder(spark, path).commit(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        folder = VersionedFolder(spark, path).newest()
        load_tasks = [
            partial(FeaturePipeline.load, spark, posixpath.join(folder, "preparation")),
            partial(RandomForestRegressionModel.load, posixpath.join(folder, "forest")),
        ]
        label_range = json.loads(
            (SharedPath(spark, folder) / _LABEL_RANGE_FILE).read_bytes()
        )
        return cls(*run_concurrently(spark, load_tasks), tuple(label_range))

    def _bounded(self, prediction_col: str) -> Column:
        min_label, max_label = map(lit, self.label_range)
        return greatest(min_label, least(max_label, prediction_col))


def select_training_examples(movies: DataFrame) -> DataFrame:
    """Return the labelled movies with only the columns needed for training."""
    examples = with_numeric_features(labelled(movies))
    if "row_id" in movies.columns:
        return examples.select("row_id", "label", *FEATURES)
    return with_content_id(examples.select("label", *FEATURES))


def fit_rating_model(
    train: DataFrame, seed: int = SEED, max_depth: int = MAX_DEPTH
) -> RatingModel:
    """Fit the feature pipeline and a random forest using only the examples in ``train``."""
    spark = train.sparkSession
    label_stats = train.agg(count("*"), F.min("label"), F.max("label"))
    pipeline, (row_count, min_label, max_label) = run_concurrently(
        spark, [partial(FeaturePipeline.fit, train), label_stats.first]
    )
    with training_set(pipeline.transform(train), row_count) as training_data:
        forest = fit_forest(training_data, pipeline.genres.size, seed, max_depth)
    return RatingModel(pipeline, forest, (min_label, max_label))


def feature_importance(movies: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the feature importances of a random forest trained on all labelled movies."""
    with temporary_table(select_training_examples(movies)) as train:
        model = fit_rating_model(train, seed)
        training_stats = {
            "training_rows": lit(train.count()).cast("bigint"),
            "trees": lit(model.forest.getNumTrees),
        }
    return model.importances(movies.sparkSession).withColumns(training_stats)


def cross_validate(
    movies: DataFrame,
    depths: Sequence[int] = (3, 5, 8),
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return the RMSE per depth and held-out fold, alongside a mean-prediction baseline.

    ``chosen`` marks the depth with the lowest mean RMSE. Ties go to the smaller depth.
    """
    spark = movies.sparkSession
    with temporary_table(
        with_fold(select_training_examples(movies), folds, seed)
    ) as folds_df:
        fold_tasks = [
            partial(_evaluate_fold, folds_df, fold, depths, seed)
            for fold in range(1, folds + 1)
        ]
        parallelism = max_concurrent_forests(
            spark, folds_df.count() * (folds - 1) // folds
        )
        results = list(
            chain.from_iterable(run_concurrently(spark, fold_tasks, parallelism))
        )

    def mean_rmse(depth: int) -> float:
        depth_results = (result for result in results if result["max_depth"] == depth)
        return fmean(result["rmse"] for result in depth_results if result["test_rows"])

    best_depth = min(sorted(depths), key=mean_rmse)
    return literal_table(
        spark,
        [{**result, "chosen": result["max_depth"] == best_depth} for result in results],
        "max_depth int, fold int, total_rows bigint, test_rows bigint, rmse double, "
        "baseline_rmse double, chosen boolean",
    )


def _evaluate_fold(
    dealt: DataFrame, fold: int, depths: Sequence[int], seed: int
) -> list[dict]:
    """Hold out ``fold``, train at the largest depth and score every depth on it in one pass."""
    train = dealt.filter(col("fold") != fold)
    test = dealt.filter(col("fold") == fold)
    train_rows, train_mean = train.agg(count("*"), avg("label")).first()
    model = fit_rating_model(train, seed, max(depths))

    scored = model.predict_at_depths(test, {f"at_{depth}": depth for depth in depths})
    predictions = [lit(train_mean), *(col(f"at_{depth}") for depth in depths)]
    test_rows, baseline_rmse, *depth_rmses = scored.agg(
        count("*"), *(rmse(prediction, col("label")) for prediction in predictions)
    ).first()
    return [
        {
            "max_depth": depth,
            "fold": fold,
            "total_rows": train_rows + test_rows,
            "test_rows": test_rows,
            "rmse": depth_rmse,
            "baseline_rmse": baseline_rmse,
        }
        for depth, depth_rmse in zip(depths, depth_rmses, strict=True)
    ]
