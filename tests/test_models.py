"""Tests for plans with no SQL equivalent, using brute force, error bounds or holdout accuracy."""

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxtally.distributed import groups
from boxtally.models import forecasts, styles
from boxtally.operators.teams import compute_game_results
from boxtally.plans import inventory, modelling, players
from boxtally.plans.common_sql import STAT_LINE_CTES, expand_template, season
from boxtally.plans.teams_sql import GAME_RESULT_CTES
from boxtally.sources.data_folder import DataFolder
from tests.build import line, table
from tests.compare import run_duckdb, to_sorted_tuples


def query_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_duckdb(data_dir, sql).to_pylist()]


def load_standardized_profiles(data_dir):
    rate_exprs = expand_template(
        "coalesce(sum(#), 0) * 60 / sum(seconds) AS #", styles.PROFILE_STATS
    )
    sql = f"""WITH {STAT_LINE_CTES} SELECT person_id, {rate_exprs} FROM lines WHERE played
        GROUP BY 1 HAVING sum(seconds) >= 6000 ORDER BY 1"""
    rows = query_rows(data_dir, sql)
    features = np.array([row[1:] for row in rows])
    return [row[0] for row in rows], (features - features.mean(0)) / features.std(0)


def test_strength_ratings_match_linear_system_solution(spark, data_dir):
    sql = f"WITH {GAME_RESULT_CTES} SELECT {season('game_date')}, team_id, opponent_id, margin FROM results"
    results = query_rows(data_dir, sql)
    game_counts = Counter((year, team) for year, team, _, _ in results)
    index = {key: i for i, key in enumerate(sorted(game_counts))}
    matrix = np.diag([game_counts[key] + 10.0 for key in index])
    target = np.full(len(index), 1000.0)
    for year, team, opponent, margin in results:
        matrix[index[year, team], index[year, opponent]] -= 1
        target[index[year, team]] += margin
    ratings_df = modelling.team_strength_ratings(spark, data_dir)
    assert all(
        mean == pytest.approx(100)
        for _, mean in to_sorted_tuples(ratings_df.groupBy(1).avg("rating"))
    )
    assert to_sorted_tuples(ratings_df) == [
        (*key, game_counts[key], pytest.approx(rating, rel=5e-4))
        for key, rating in zip(index, np.linalg.solve(matrix, target))
    ]


def test_elo_ratings_match_sequential_monthly_updates(spark, messy_dir):
    sql = f"""WITH {GAME_RESULT_CTES}
        SELECT strftime(game_date, '%Y-%m'), team_id, opponent_id, margin FROM results"""
    results = query_rows(messy_dir, sql)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month in sorted({row[0] for row in results}):
        residuals_by_team = defaultdict(list)
        for _, team, opponent, margin in (row for row in results if row[0] == month):
            expected_score = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            residuals_by_team[team].append((np.sign(margin) + 1) / 2 - expected_score)
        for team, residuals in residuals_by_team.items():
            ratings[team] += 100 * np.mean(residuals)
            expected.append(
                (team, month, len(residuals), pytest.approx(ratings[team], rel=1e-12))
            )
    assert to_sorted_tuples(modelling.team_elo_ratings(spark, messy_dir)) == sorted(
        expected
    )


def test_adjusted_points_match_closed_form_ridge_solution(spark, data_dir, monkeypatch):
    # The realistic dataset has more nodes than this limit, so only hub node values are broadcast.
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 200)
    sql = f"""WITH {STAT_LINE_CTES} SELECT person_id, opponent_id, points FROM lines
        WHERE played AND points IS NOT NULL AND opponent_id IS NOT NULL"""
    person_ids, opponent_ids, points = np.array(query_rows(data_dir, sql)).T
    unique_ids = np.unique(person_ids)
    design_matrix = (
        np.hstack(
            [
                person_ids[:, None] == unique_ids,
                opponent_ids[:, None] == np.unique(opponent_ids),
            ]
        )
        * 1.0
    )
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    adjusted_points = points.mean() + np.linalg.solve(
        normal_matrix, design_matrix.T @ (points - points.mean())
    )
    assert to_sorted_tuples(modelling.opponent_adjusted_points(spark, data_dir)) == [
        (
            p,
            (person_ids == p).sum(),
            points[person_ids == p].mean(),
            pytest.approx(value, rel=2.5e-3),
        )
        for p, value in zip(unique_ids, adjusted_points)
    ]


def test_teammate_components_match_merged_rosters(spark, data_dir):
    sql = """SELECT list(person_id) FROM player_game_logs
        GROUP BY game_id, team_id, if(team_id IS NULL, person_id, 0)"""
    components = []
    for (roster,) in query_rows(data_dir, sql):
        disjoint = [group for group in components if group.isdisjoint(roster)]
        components = [
            *disjoint,
            set(roster).union(
                *(group for group in components if group not in disjoint)
            ),
        ]
    expected = sorted(
        (person_id, min(group), len(group))
        for group in components
        for person_id in group
    )
    assert to_sorted_tuples(players.teammate_components(spark, data_dir)) == expected


def test_similar_players_match_exact_nearest_neighbours(spark, data_dir):
    person_ids, features = load_standardized_profiles(data_dir)
    distances = np.linalg.norm(features[:, None] - features, axis=2) + np.diag(
        [np.inf] * len(person_ids)
    )
    assert to_sorted_tuples(modelling.similar_players(spark, data_dir)) == [
        (
            person_ids[i],
            rank + 1,
            person_ids[j],
            pytest.approx(distances[i, j], rel=1e-9),
        )
        for (i, rank), j in np.ndenumerate(distances.argsort(axis=1)[:, :5])
    ]


def test_archetype_clustering_converges_with_low_inertia(spark, sample_dir):
    expected_ids, features = load_standardized_profiles(sample_dir)
    result = styles.cluster_archetypes(DataFolder(spark, sample_dir).game_logs())
    person_ids, labels = np.array(
        to_sorted_tuples(result.players, "person_id", "archetype")
    ).T
    assert person_ids.tolist() == expected_ids
    summary = np.array(to_sorted_tuples(result.summary))
    centroids = np.array([features[labels == label].mean(0) for label in range(6)])
    assert summary[:, 1].tolist() == np.bincount(labels).tolist()
    assert summary[:, 2:] == pytest.approx(centroids)
    assert (
        np.mean(
            np.linalg.norm(features[:, None] - centroids, axis=2).argmin(1) == labels
        )
        >= 0.95
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_archetype_clustering_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(styles, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        styles.cluster_archetypes(DataFolder(spark, sample_dir).game_logs(), starts=1)


def test_positions_are_inferred_without_label_leakage(spark, sample_dir):
    logs_df = DataFolder(spark, sample_dir).game_logs()
    baseline = styles.infer_positions(logs_df)
    holdout_count, accuracy = baseline.summary.first()
    assert holdout_count >= 100 and accuracy >= 0.8
    fold_filter = "pmod(xxhash64(person_id), 4) = 0"
    relabelled_df = logs_df.withColumn(
        "position", F.expr(f"IF({fold_filter}, 'C', position)")
    )
    before, after = (
        to_sorted_tuples(
            result.players.filter(fold_filter), "person_id", "predicted_position"
        )
        for result in (baseline, styles.infer_positions(relabelled_df))
    )
    assert before == after


def test_points_forecast_beats_both_baselines(spark, sample_dir):
    logs_df = DataFolder(spark, sample_dir).game_logs()
    forecast = forecasts.forecast_points(logs_df, modelling.CUTOFF)
    actual, predicted = np.array(
        to_sorted_tuples(forecast.predictions, "points", "predicted_points")
    ).T
    metrics = forecast.errors.first()
    sql = "SELECT count(points) FROM player_game_logs WHERE game_date >= '2026-01-01'"
    assert [(metrics.lines,)] == query_rows(sample_dir, sql)
    assert predicted.min() >= 0
    assert metrics.model_error == pytest.approx(
        np.sqrt(np.mean((actual - predicted) ** 2))
    )
    assert metrics.model_error <= min(
        0.85 * metrics.training_mean_error, metrics.player_mean_error
    )


def test_winner_forecast_beats_home_win_rate_baseline(spark, samples_dir):
    sample_dir = f"{samples_dir}/sf0.1"
    results_df = compute_game_results(DataFolder(spark, sample_dir).game_logs())
    forecast = forecasts.forecast_winners(results_df, modelling.CUTOFF)
    sql = f"""WITH {GAME_RESULT_CTES} SELECT game_id, team_id, opponent_id, margin > 0 FROM results
        WHERE hosts AND NOT opponent_hosts AND margin != 0 AND game_date >= '2026-01-01'"""
    assert [row[:4] for row in to_sorted_tuples(forecast.predictions)] == sorted(
        query_rows(sample_dir, sql)
    )
    metrics = forecast.errors.first()
    assert metrics.games >= 500
    assert metrics.model_error <= 0.96 * metrics.home_share_error


@pytest.mark.parametrize(
    "forecast",
    [
        forecasts.forecast_points,
        lambda logs_df, cutoff: forecasts.forecast_winners(
            compute_game_results(logs_df), cutoff
        ),
    ],
    ids=["points", "winners"],
)
def test_forecasts_do_not_leak_same_day_or_future_data(spark, messy_dir, forecast):
    logs_df = DataFolder(spark, messy_dir).game_logs()
    date_filter = "game_date >= '2026-03-13'"
    perturbed_df = logs_df.withColumns(
        {
            "points": F.expr(f"IF({date_filter}, points * 3, points)"),
            "minutes": F.expr(f"IF({date_filter}, '1:00', minutes)"),
        }
    )
    game_dates_df = logs_df.groupBy("game_id").agg(F.max("game_date").alias("day"))
    eval_games_df = game_dates_df.filter("day <= '2026-03-13'")
    predictions = []
    for input_df in (logs_df, perturbed_df):
        all_predictions_df = forecast(input_df, modelling.CUTOFF).predictions
        eval_predictions_df = all_predictions_df.join(eval_games_df, "game_id", "semi")
        predictions.append(
            {row[:2]: row[-1] for row in to_sorted_tuples(eval_predictions_df)}
        )
    common_keys = predictions[0].keys() & predictions[1].keys()
    assert len(common_keys) > 5
    assert all(
        predictions[0][key] == pytest.approx(predictions[1][key]) for key in common_keys
    )


def test_models_handle_single_game_without_training_data(spark):
    make_row = partial(
        line, "g", day="2026-02-01", home_team_id=1, away_team_id=2, minutes="120:00"
    )
    logs_df = table(
        spark,
        [
            make_row(1, team_id=1, points=9, position="G"),
            make_row(2, team_id=2, points=4),
        ],
    )
    points_forecast = forecasts.forecast_points(logs_df, modelling.CUTOFF)
    assert to_sorted_tuples(points_forecast.predictions) == [
        ("g", 1, 9, 0.0),
        ("g", 2, 4, 0.0),
    ]
    winner_forecast = forecasts.forecast_winners(
        compute_game_results(logs_df), modelling.CUTOFF
    )
    assert to_sorted_tuples(winner_forecast.predictions) == [("g", 1, 2, True, 0.5)]
    assert to_sorted_tuples(
        styles.cluster_archetypes(logs_df).players, "archetype"
    ) == [(0,), (1,)]
    positions_df = styles.infer_positions(logs_df).players.filter(
        "predicted_position IN ('C', 'F', 'G')"
    )
    assert to_sorted_tuples(positions_df, "person_id", "known_position") == [
        (1, "G"),
        (2, None),
    ]


def near(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_load_summary_is_within_tolerance(spark, data_dir):
    sql = f"""WITH {STAT_LINE_CTES}
        SELECT level, period, count(*), count(DISTINCT game_id), count(DISTINCT person_id)
        FROM (SELECT *, unnest(['month', 'season', 'all']) AS level,
            unnest([strftime(game_date, '%Y-%m'), season, 'all']) AS period FROM lines)
        WHERE period IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    expected = [(*row[:3], *map(near, row[3:])) for row in query_rows(data_dir, sql)]
    assert to_sorted_tuples(inventory.approx_load_summary(spark, data_dir)) == expected


def test_approx_active_players_is_within_tolerance(spark, data_dir):
    sql = f"""WITH {STAT_LINE_CTES}
        SELECT game_date AS today, count(*) AS lines, (SELECT count(DISTINCT person_id) FROM dated
            WHERE played AND days.game_date - game_date BETWEEN 0 AND 29) AS active
        FROM dated AS days WHERE played GROUP BY 1 ORDER BY 1"""
    expected = [
        (day, row_count, near(active_count))
        for day, row_count, active_count in query_rows(data_dir, sql)
    ]
    assert (
        to_sorted_tuples(inventory.approx_active_players(spark, data_dir)) == expected
    )
