"""Forecast player points and game winners.

To avoid data leakage, features aggregate strictly earlier days and each model is trained on games
before a cutoff date. Errors on games from the cutoff onward are therefore out-of-sample.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import look_up
from boxtally.distributed.history import prior_days_window, sum_prior_days
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import decimal_minutes
from boxtally.functions.sides import at_home, opponent_id
from boxtally.operators.game_log import PLAYER_KEY, filter_games_since
from boxtally.sources.scratch import stash

# Lookback windows for player features, in days on which the player had a game; None is unbounded.
HORIZONS = {"career": None, "month": 15, "week": 4}
# Pseudo-counts that shrink team and defence estimates towards the average.
PRIOR_GAMES = 5
PRIOR_LINES = 100


@dataclass(frozen=True)
class Forecast:
    """Predictions for held-out games and a single row of error metrics."""

    predictions: DataFrame
    errors: DataFrame


def forecast_points(logs: DataFrame, cutoff: date) -> Forecast:
    """Predict points per stat line by linear regression on player form, venue and opposing defence.

    RMSE is reported for the model and two baselines: the training mean and the player's mean over
    prior games.
    """
    games = filter_games_since(logs).filter("points IS NOT NULL")
    is_train = F.col("game_date") < cutoff
    train_stats = (
        games.filter(is_train)
        .agg(*aliased_columns(mean="avg(points)", spread="var_pop(points)"))
        .first()
    )
    mean_sql = f"{train_stats.mean or 0.0!r}D"
    features_df = stash(
        _with_history(games).selectExpr(
            "game_id",
            "person_id",
            "game_date",
            "points",
            f"coalesce(try_divide(points_career, games_career), {mean_sql}) AS own_mean",
            f"array({', '.join(_build_points_features(mean_sql))}) AS features",
        )
    )
    estimate_sql = "own_mean"
    if train_stats.spread:
        regression = LinearRegression(labelCol="points", solver="normal", regParam=0.01)
        estimate_sql = _fit_linear_sql(regression, features_df.filter(is_train))
    prediction_sql = f"greatest({estimate_sql}, 0D) AS predicted_points"
    test_df = features_df.filter(~is_train).selectExpr("*", prediction_sql)
    preds = {
        "model": "predicted_points",
        "training_mean": mean_sql,
        "player_mean": "own_mean",
    }
    errors = {
        f"{name}_error": f"sqrt(avg(pow(points - {p}, 2)))" for name, p in preds.items()
    }
    return Forecast(
        test_df.select("game_id", "person_id", "points", "predicted_points"),
        test_df.agg(*aliased_columns(lines="count(*)", **errors)),
    )


def forecast_winners(results: DataFrame, cutoff: date) -> Forecast:
    """Predict the home win probability from the difference between the teams' prior margins.

    Mean squared error (Brier score) is reported for the model and for a baseline that always
    predicts the training set's home win rate.
    """
    results = stash(results)
    prior_totals = sum_prior_days(
        results, ["team_id"], games="count(*)", margins="sum(margin)"
    )
    strengths = prior_totals.selectExpr(
        "team_id", "game_date", f"margins / (games + {PRIOR_GAMES}) AS strength"
    )
    opponent_strengths = strengths.toDF("opponent_id", "game_date", "opposing")
    home_results = results.filter("hosts AND NOT opponent_hosts AND margin != 0")
    with_strength = look_up(home_results, strengths, ["team_id", "game_date"])
    features_df = stash(
        look_up(
            with_strength, opponent_strengths, ["opponent_id", "game_date"]
        ).selectExpr(
            "game_id",
            "game_date",
            "team_id AS home_team_id",
            "opponent_id AS away_team_id",
            "margin > 0 AS home_won",
            "double(margin > 0) AS label",
            "array(strength - opposing) AS features",
        )
    )
    is_train = F.col("game_date") < cutoff
    home_win_rate = features_df.filter(is_train).agg(F.avg("label")).first()[0]
    prob_sql = baseline_sql = "0.5D" if home_win_rate is None else f"{home_win_rate!r}D"
    if home_win_rate not in (None, 0, 1):
        regression = LogisticRegression(regParam=0.001, tol=1e-5)
        log_odds_sql = _fit_linear_sql(regression, features_df.filter(is_train))
        prob_sql = f"1 / (1 + exp(-({log_odds_sql})))"
    test_df = features_df.filter(~is_train).selectExpr(
        "*", f"{prob_sql} AS home_win_probability"
    )
    preds = {"model": "home_win_probability", "home_share": baseline_sql}
    errors = {f"{name}_error": f"avg(pow(label - {p}, 2))" for name, p in preds.items()}
    return Forecast(
        test_df.drop("game_date", "label", "features"),
        test_df.agg(*aliased_columns(games="count(*)", **errors)),
    )


def _build_points_features(mean_sql: str) -> list[str]:
    """Build SQL features on ``_with_history``, shrinking small-sample rates to broader averages."""
    career_avg = f"((points_career + {mean_sql}) / (games_career + 1))"
    return [
        career_avg,
        f"(points_month + {career_avg}) / (games_month + 1)",
        f"(points_week + {career_avg}) / (games_week + 1)",
        f"(points_career + {mean_sql}) / (played_career + 1)",
        "shots_career / (games_career + 1)",
        "minutes_week / (games_week + 1)",
        "1 / (games_career + 1)",
        f"{career_avg} * int(hosts)",
        f"{career_avg} * (conceded - {mean_sql} * faced) / (faced + {PRIOR_LINES})",
    ]


def _with_history(games: DataFrame) -> DataFrame:
    """Add prior player totals for each of the ``HORIZONS`` and the opponent's points conceded."""
    lines = games.selectExpr(
        "game_id",
        "person_id",
        "game_date",
        "points",
        f"{decimal_minutes.sql()} AS minutes",
        "field_goals_attempted AS shots",
        f"{at_home.sql()} AS hosts",
        f"{opponent_id.sql()} AS opponent_id",
    )
    daily_aggs = {
        "games": "count(*)",
        "played": "count_if(minutes > 0)",
        "points": "sum(points)",
        "minutes": "sum(minutes)",
        "shots": "sum(shots)",
    }
    window_aggs = {
        f"{name}_{horizon}": f"coalesce(sum({name}) {prior_days_window(PLAYER_KEY, days)}, 0)"
        for name in daily_aggs
        for horizon, days in HORIZONS.items()
    }
    keys = [*PLAYER_KEY, "game_date"]
    player_history = (
        lines.groupBy(keys)
        .agg(*aliased_columns(**daily_aggs))
        .select(*keys, *aliased_columns(**window_aggs))
    )
    defences = sum_prior_days(
        lines, ["opponent_id"], conceded="sum(points)", faced="count(*)"
    )
    return look_up(
        look_up(lines, defences, ["opponent_id", "game_date"]), player_history, keys
    )


def _fit_linear_sql(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> str:
    """Fit a linear model and return its linear predictor as SQL, so scoring is plain arithmetic."""
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights))
    return " + ".join([f"{model.intercept!r}D", *terms])
