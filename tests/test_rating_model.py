"""Tests for the feature pipeline and random forest rating model, using synthetic movies."""

import random
from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, isnan, rand, size

from tallybrook.ml.forest import max_concurrent_forests, training_set
from tallybrook.plans.movies import features, jobs, models
from tallybrook.sources.csv_folders import CsvFolder
from tallybrook.sources.tables import read_table, stream_table
from tests import brute_force
from tests.support import (
    add_csv_file,
    add_to_table,
    assert_rows_equal,
    uncommit_last_batch,
    make_movie,
)


def make_correlated_movies(count):
    """Generate movies whose rating correlates with genre and vote count."""
    rng = random.Random(3)
    feature_values = [(rng.randrange(3), rng.randrange(100)) for _ in range(count)]
    return [
        make_movie(
            n,
            genre=f"G{genre_id}",
            vote_count=votes,
            rating=2 * (genre_id % 2) + votes // 20 + n % 2,
        )
        for n, (genre_id, votes) in enumerate(feature_values)
    ]


@pytest.fixture
def table_of(spark, tmp_path_factory):
    def build_table(rows):
        folder = tmp_path_factory.mktemp("movies")
        add_to_table(folder, "movies", rows)
        return read_table(spark, str(folder), "movies")

    return build_table


def test_feature_pipeline_imputes_new_rows_with_training_statistics(table_of):
    train_values = [("b", 1.9, "1"), ("a", 2.0, "2"), ("b", 2.0, "n/a")]
    train_df = table_of(
        [make_movie(0, genre=g, vote_count=v, gross=x) for g, v, x in train_values]
    )
    pipeline = features.FeaturePipeline.fit(features.with_integer_features(train_df))

    incomplete_movie = make_movie(
        1, genre="a", vote_count=3e9, gross=None, year=float("nan")
    )
    test_df = table_of(
        [
            incomplete_movie,
            make_movie(2, genre="unseen", year=1999.9),
            make_movie(3, genre=None),
        ]
    )
    features_df = pipeline.transform(features.with_integer_features(test_df))
    expected = [(1, [1.0, 1.0, 1.5, 2000.0]), (2, [0.0, 10.0, 1.5, 1999.0])]
    assert_rows_equal(
        features_df.select("row_id", vector_to_array("features")), expected
    )


def test_forest_is_independent_of_partitioning_and_row_order(table_of):
    movies_df = table_of(make_correlated_movies(400))
    importances = models.feature_importance(movies_df).collect()
    shuffled_df = movies_df.repartition(5).sortWithinPartitions(rand())
    assert models.feature_importance(shuffled_df).collect() == importances
    assert [row["importance"] > 0 for row in importances] == [True, True, False, False]


def test_rating_and_metascore_do_not_leak_into_features(table_of):
    movies_df = table_of(
        [make_movie(n, rating=n % 10, metascore=n % 10) for n in range(100)]
    )
    assert_rows_equal(
        models.feature_importance(movies_df).select("importance"), [(0.0,)] * 4
    )


@pytest.mark.parametrize("count", [1, 2, 600])
def test_model_handles_unique_genre_per_movie(table_of, count):
    movies_df = table_of(
        [make_movie(n, genre=f"G{n}", rating=5 + n % 3) for n in range(count)]
    )
    examples_df = models.select_training_examples(movies_df)
    model = models.fit_rating_model(examples_df)
    assert model.forest.getMaxBins() == max(523, count) and model.forest.getBootstrap()
    assert (
        model.predict(examples_df).where(col("prediction").between(5, 7)).count()
        == count
    )


def test_forest_job_evaluates_on_20_percent_holdout(spark, tmp_path, output):
    lines = [
        "{id},x,{rating},,{vote_count},{genre},2.5,2000".format(**row)
        for row in make_correlated_movies(600)
    ]
    invalid_lines = ["u1,x,n/a,,1,G0,1,2000", "u2,x,5,,1,,1,2000"]
    rare_genre_lines = [f'r{n},x,3,,"1,234",Rare {n}' for n in range(20)]
    header = "Id,Name,Rating,MetaScore,Vote Count,Genre,Gross,Year"
    add_csv_file(
        tmp_path / "inbox",
        header,
        *lines,
        *[lines[0]] * 300,
        *invalid_lines,
        *rare_genre_lines,
    )
    evaluation = jobs.evaluate_rating_forest(
        CsvFolder(spark, str(tmp_path / "inbox")), output
    )

    scored_pdf = evaluation.scored.toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert len(scored_pdf) == 920 and test_pdf.id.str.startswith("r").any()
    brute_force.assert_forest_evaluation(scored_pdf)
    expected_null_counts = [
        ("MetaScore", 922),
        ("Genre", 1),
        ("Gross", 20),
        ("Year", 20),
    ]
    assert_rows_equal(evaluation.tables["null_counts"], expected_null_counts)
    assert (5, "Vote_Count", "string") in evaluation.tables["column_types"].collect()
    assert_rows_equal(
        evaluation.tables["frequent_labels"].drop("position"),
        test_pdf.label.value_counts().items(),
    )
    assert evaluation.tables["test_predictions"].where(
        size("features") == 4
    ).count() == len(test_pdf)
    summary = evaluation.tables["model_summary"].first()
    assert (summary["trees"], summary["genres"]) == (
        20,
        3 + train_pdf.id.str.startswith("r").sum(),
    )


def test_stream_is_scored_exactly_once_with_saved_model(
    spark, table_of, tmp_path, output
):
    history_df = table_of(make_correlated_movies(200))
    for start_id, train_df in ((0, history_df), (10, history_df.limit(0))):
        unrated_movie = make_movie(start_id, genre="G1", rating=None)
        unseen_genre_movie = make_movie(start_id + 1, genre="unseen", gross="-")
        add_to_table(
            tmp_path,
            "movies",
            [unrated_movie, unseen_genre_movie, make_movie(start_id + 2, genre=None)],
        )
        stream_df = stream_table(spark, str(tmp_path), "movies")
        scored_df = jobs.predict_ratings(train_df, stream_df, output)
        uncommit_last_batch(output)

    ids, predictions = zip(
        *sorted(scored_df.select("row_id", "prediction").collect()), strict=True
    )
    assert ids == (0, 1, 10, 11)
    assert predictions[:2] == predictions[2:] and predictions[0] > predictions[1]


def test_forests_train_sequentially_on_large_datasets(spark):
    assert (
        max_concurrent_forests(spark, 100) > max_concurrent_forests(spark, 10**12) == 1
    )


def test_cross_validation_fits_one_forest_per_fold(table_of, monkeypatch):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, df):
        fit_calls.append((regressor.getMaxDepth(), regressor.getCacheNodeIds()))
        return original_fit(regressor, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    result_df = models.cross_validate(table_of(make_correlated_movies(300)))
    assert result_df.select("rmse").distinct().count() == 9
    assert fit_calls == [(8, True)] * 3


@pytest.mark.parametrize("count", [2, 500])
def test_predict_at_depths_matches_separately_trained_forests(table_of, count):
    train_df = models.select_training_examples(table_of(make_correlated_movies(count)))
    test_df = models.select_training_examples(
        table_of(
            [
                *make_correlated_movies(600),
                make_movie(600, genre="unseen", vote_count=None),
            ]
        )
    )
    depths = {"middle": 5, "root": 0, "deep": 8, "shallow": 3}
    model = models.fit_rating_model(train_df, seed=7, max_depth=8)
    predictions = model.predict_at_depths(test_df, depths).collect()

    with training_set(model.preparation.transform(train_df), count) as features_df:
        for name, depth in depths.items():
            regressor = RandomForestRegressor(
                numTrees=20, maxDepth=depth, maxBins=523, seed=7
            )
            reference_df = replace(model, forest=regressor.fit(features_df)).predict(
                test_df
            )
            expected = sorted(reference_df.select("row_id", "prediction").collect())
            assert sorted((row["row_id"], row[name]) for row in predictions) == expected


def test_cross_validation_handles_edge_case_movies(spark, odd_tables):
    result_df = models.cross_validate(
        read_table(spark, odd_tables, "movies"), depths=(1, 2), folds=2
    )
    assert (
        result_df.where(~isnan("rmse")).count() == 4
        and result_df.where("chosen").count() == 2
    )
