"""Tests for queries with no SQL equivalent, using brute force, error bounds and holdout accuracy."""

from collections import Counter

import numpy as np
import pytest

from tallybrook.plans.duckdb_fragments import parse_double_sql
from tallybrook.plans.mortality import queries as mortality
from tallybrook.plans.mortality.duckdb_sql import COMPLETE_RECORDS
from tallybrook.plans.movies import queries as movies
from tallybrook.plans.vehicles import queries as vehicles
from tallybrook.plans.vehicles.duckdb_sql import FINITE_ROWS
from tests import brute_force
from tests.support import (
    add_to_table,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_vehicle,
)

LABELLED_MOVIES_CLAUSE = "FROM movies WHERE genre IS NOT NULL AND isfinite(rating)"


def run_duckdb_query(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def query_sorted_values(folder, sql):
    return np.sort([value for (value,) in run_duckdb_query(folder, sql)])


@pytest.mark.parametrize(
    ("query", "samples"),
    [
        (
            mortality.regression,
            f"SELECT row_id, population, suicides_no FROM ({COMPLETE_RECORDS})",
        ),
        (
            vehicles.regression,
            f"SELECT row_id, engine_size, cylinders::DOUBLE FROM {FINITE_ROWS}",
        ),
    ],
    ids=["mortality", "vehicles"],
)
def test_regression_fits_train_rows_and_ranks_test_rows(
    spark, any_tables, query, samples
):
    result_df = query(spark, any_tables)
    assert_rows_equal(
        result_df.select("row_id", "feature", "label"),
        run_duckdb_query(any_tables, samples),
    )

    pdf = result_df.toPandas()
    if len(pdf):
        brute_force.assert_holdout_regression(pdf)
    test_pdf = pdf[pdf.split == "test"].sort_values(
        ["label", "row_id"], ascending=[False, True]
    )
    assert list(test_pdf.test_position) == list(range(1, len(test_pdf) + 1))
    assert pdf[pdf.split == "train"].test_position.isna().all()


@pytest.mark.parametrize(
    "dataset", [mortality, vehicles], ids=["mortality", "vehicles"]
)
def test_holdout_metrics_use_same_split_as_regression(spark, filled_tables, dataset):
    expected = []
    for split, split_pdf in (
        dataset.regression(spark, filled_tables).toPandas().groupby("split")
    ):
        rmse = brute_force.rmse(split_pdf.prediction, split_pdf.label)
        mae = (split_pdf.prediction - split_pdf.label).abs().mean()
        expected.append(
            (
                split,
                len(split_pdf),
                rmse,
                mae,
                1 - rmse**2 / split_pdf.label.var(ddof=0),
            )
        )
    assert_rows_equal(dataset.held_out_errors(spark, filled_tables), expected)


def test_clustering_recovers_synthetic_profiles(spark, tmp_path):
    profiles = [(1.0, 3, 5.0), (2.0, 4, 9.0), (5.0, 12, 30.0), (6.0, 12, 36.0)]
    cluster_ids = [0] * 30 + [1, 2, 3] * 6
    points = [
        np.add(profiles[cluster_id], (0, 0, i % 2))
        for i, cluster_id in enumerate(cluster_ids)
    ]
    rows = [
        make_vehicle(0, engine_size=x, cylinders=int(y), fuel_con_comb=z)
        for x, y, z in points
    ]
    add_to_table(tmp_path, "vehicles", [*rows, make_vehicle(1, model=None)])

    scores = brute_force.silhouettes(points, cluster_ids)
    expected = [
        (
            n,
            x,
            float(y),
            z + 0.5,
            cluster_ids.count(n),
            scores[np.equal(cluster_ids, n)].mean(),
        )
        for n, (x, y, z) in enumerate(profiles)
    ]
    assert_rows_equal(vehicles.profile_clusters(spark, str(tmp_path)), expected)


def test_identical_vehicles_form_one_cluster_with_null_silhouette(spark, tmp_path):
    add_to_table(tmp_path, "vehicles", [make_vehicle(row_id) for row_id in range(3)])
    folder = str(tmp_path)
    assert_rows_equal(
        vehicles.profile_clusters(spark, folder), [(0, 2.0, 4.0, 8.0, 3, None)]
    )
    assert_rows_equal(
        vehicles.class_silhouette(spark, folder), [("Compact", 3, None, None)]
    )
    expected_sweep = [(k, 2.0, 3, 0, 2.0, None) for k in range(2, 6)]
    assert_rows_equal(vehicles.cluster_sweep(spark, folder), expected_sweep)


def test_profile_clusters_include_all_valid_vehicles(spark, any_tables):
    cluster_sizes = [
        row["row_count"]
        for row in vehicles.profile_clusters(spark, any_tables).collect()
    ]
    assert [(sum(cluster_sizes),)] == run_duckdb_query(
        any_tables, f"SELECT count(*) FROM {FINITE_ROWS}"
    )


def test_co2_regression_matches_least_squares(spark, filled_tables):
    sql = (
        f"SELECT engine_size, cylinders, fuel_con_comb, co2_emission FROM {FINITE_ROWS}"
    )
    rows = np.array(run_duckdb_query(filled_tables, sql))
    intercept, weights, rmse = brute_force.least_squares(rows[:, :3], rows[:, 3])
    result = vehicles.co2_regression(spark, filled_tables).first()
    assert result == pytest.approx((len(rows), intercept, *weights, rmse), rel=1e-8)


def test_co2_regression_returns_nulls_for_empty_input(spark, empty_tables):
    assert_rows_equal(vehicles.co2_regression(spark, empty_tables), [(0, *[None] * 5)])


def test_each_sweep_step_bisects_one_cluster_to_convergence(spark, filled_tables):
    engine_sizes = query_sorted_values(
        filled_tables, f"SELECT engine_size FROM {FINITE_ROWS}"
    )
    sweep_pdf = (
        vehicles.cluster_sweep(spark, filled_tables)
        .toPandas()
        .sort_values("engine_size")
    )
    previous_boundaries = set()
    for k in range(2, 6):
        step_pdf = sweep_pdf[sweep_pdf.k == k]
        expanded_pdf = step_pdf.loc[step_pdf.index.repeat(step_pdf.row_count)]
        cluster_ids, centres = (
            expanded_pdf.cluster.to_numpy(),
            expanded_pdf.centre.to_numpy(),
        )
        np.testing.assert_array_equal(expanded_pdf.engine_size, engine_sizes)
        assert list(step_pdf.cluster.unique()) == list(range(k))
        np.testing.assert_allclose(
            centres, [engine_sizes[cluster_ids == n].mean() for n in cluster_ids]
        )
        np.testing.assert_allclose(
            expanded_pdf.silhouette,
            brute_force.silhouettes(engine_sizes, cluster_ids).mean(),
        )

        boundaries = set(np.flatnonzero(np.diff(cluster_ids)))
        assert len(boundaries) == k - 1
        (boundary,) = boundaries - previous_boundaries
        assert (
            engine_sizes[boundary]
            <= (centres[boundary] + centres[boundary + 1]) / 2
            <= engine_sizes[boundary + 1]
        )
        previous_boundaries = boundaries


@pytest.mark.parametrize(
    ("query", "matches"),
    [
        (
            vehicles.small_engines,
            "make, model, engine_size FROM vehicles WHERE engine_size < 1.5",
        ),
        (
            vehicles.by_fuel,
            "make, model, fuel_type FROM vehicles WHERE fuel_type = 'Z'",
        ),
    ],
    ids=["small_engines", "by_fuel"],
)
def test_limit_returns_up_to_ten_matching_rows_without_duplication(
    spark, any_tables, query, matches
):
    source_counts = Counter(run_duckdb_query(any_tables, f"SELECT {matches}"))
    result_counts = Counter(map(tuple, query(spark, any_tables).collect()))
    assert result_counts <= source_counts and result_counts.total() == min(
        10, source_counts.total()
    )


def test_approx_distinct_name_count_is_within_ten_percent(spark, any_tables):
    sql = "SELECT rtrim(genre, ' '), count(*), count(DISTINCT name) FROM movies GROUP BY 1"
    exact_counts = {
        (genre, row_count): name_count
        for genre, row_count, name_count in run_duckdb_query(any_tables, sql)
    }
    result = movies.distinct_names_estimate(spark, any_tables).collect()
    assert {row[:2]: row[2] for row in result} == pytest.approx(
        exact_counts, rel=0.1, abs=3
    )


def test_bin_boundaries_are_approximate_quantiles(spark, filled_tables):
    bins_pdf = (
        movies.feature_bins(spark, filled_tables).toPandas().sort_values("cut_no")
    )
    feature_exprs = {
        "vote_count": "vote_count",
        "gross": parse_double_sql("gross"),
        "year": "year",
    }
    for feature, expr in feature_exprs.items():
        values = query_sorted_values(
            filled_tables, f"SELECT {expr} AS x FROM movies WHERE isfinite(x)"
        )
        cuts_pdf = bins_pdf[bins_pdf.feature == feature]
        assert list(cuts_pdf.cut_no) == list(range(1, 523))
        assert (cuts_pdf.value_count == len(values)).all()
        assert (
            cuts_pdf.boundary.is_monotonic_increasing
            and cuts_pdf.boundary.isin(values).all()
        )
        target_ranks = len(values) * cuts_pdf.cut_no / 523
        tolerance = 1 + len(values) / 2000
        assert (
            np.searchsorted(values, cuts_pdf.boundary, "left")
            <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, cuts_pdf.boundary, "right")
            >= target_ranks - tolerance
        ).all()


def test_missing_values_are_imputed_with_approximate_median(spark, filled_tables):
    result_df = movies.median_impute(spark, filled_tables)
    assert_matches_sql(
        result_df.select("row_id", "vote_count", "gross"),
        filled_tables,
        f"""SELECT row_id, if(isnan(vote_count), NULL, vote_count::DOUBLE) AS vote_count,
                   {parse_double_sql("gross")} AS gross
            FROM movies WHERE genre IS NOT NULL""",
    )
    pdf = result_df.toPandas()
    for column in ("vote_count", "gross"):
        observed = pdf[column].dropna()
        imputed = pdf[f"{column}_imputed"]
        assert (imputed[observed.index] == observed).all()
        (median,) = imputed.drop(observed.index).unique()
        assert median in observed.to_numpy()
        assert (
            max((observed < median).sum(), (observed > median).sum())
            <= 0.501 * len(observed) + 1
        )


def test_split_holds_out_twenty_percent_of_each_large_group(spark, stored_tables):
    split_by_id = dict(movies.train_test_split(spark, stored_tables).collect())
    assert sorted(split_by_id) == list(
        query_sorted_values(stored_tables, "SELECT row_id FROM movies")
    )
    groups_sql = """
        SELECT list(row_id) FROM movies
        GROUP BY GROUPING SETS ((), genre, year, landed_at::DATE) HAVING count(*) >= 1000
    """
    for (ids,) in run_duckdb_query(stored_tables, groups_sql):
        brute_force.assert_binomial(
            sum(split_by_id[row_id] == "test" for row_id in ids), len(ids), 0.2
        )


def test_vote_count_has_higher_feature_importance_than_gross_or_year(
    spark, stored_tables
):
    result_df = movies.forest_importance(spark, stored_tables)
    importances = dict(result_df.select("feature", "importance").collect())
    ((labelled_count,),) = run_duckdb_query(
        stored_tables, f"SELECT count(*) {LABELLED_MOVIES_CLAUSE}"
    )

    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) >= 0
    )
    assert importances["vote_count"] > max(importances["gross"], importances["year"])
    assert_rows_equal(
        result_df.select("training_rows", "trees"), [(labelled_count, 20)] * 4
    )


def test_forest_beats_mean_baseline_for_every_depth_and_fold(spark, stored_tables):
    pdf = movies.forest_cross_validation(spark, stored_tables).toPandas()
    ((labelled_count,),) = run_duckdb_query(
        stored_tables, f"SELECT count(*) {LABELLED_MOVIES_CLAUSE}"
    )

    trials = sorted(zip(pdf.max_depth, pdf.fold, strict=True))
    assert trials == [(depth, fold) for depth in (3, 5, 8) for fold in (1, 2, 3)]
    assert (pdf.total_rows == labelled_count).all()
    assert (pdf.groupby("max_depth").test_rows.sum() == labelled_count).all()
    assert (pdf.rmse <= 0.9 * pdf.baseline_rmse).all()
    best_depth = pdf.groupby("max_depth").rmse.mean().idxmin()
    assert (pdf.chosen == (pdf.max_depth == best_depth)).all()


def test_stream_scoring_covers_all_movies_with_genre_and_beats_baseline(
    spark, stored_tables
):
    result_df = movies.stream_scoring(spark, stored_tables)
    expected_sql = "SELECT row_id, rating FROM movies WHERE genre IS NOT NULL"
    assert_matches_sql(result_df.drop("prediction"), stored_tables, expected_sql)

    pdf = result_df.toPandas()
    rated_pdf = pdf[np.isfinite(pdf.rating)]
    assert pdf.prediction.between(rated_pdf.rating.min(), rated_pdf.rating.max()).all()
    assert brute_force.rmse(
        rated_pdf.prediction, rated_pdf.rating
    ) <= 0.85 * rated_pdf.rating.std(ddof=0)
