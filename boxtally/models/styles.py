"""Player similarity, archetype clustering and position prediction from per-minute stats."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.neighbours import nearest_neighbours
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import seconds_played
from boxtally.operators.seasons import MAIN_STATS
from boxtally.operators.teams import POSITIONS
from boxtally.session import run_concurrently
from boxtally.sources.scratch import stash

PROFILE_STATS = [*MAIN_STATS, "steals", "blocks", "three_pointers_attempted"]
MIN_MINUTES = 100
MAX_STEPS = 1_000


@dataclass(frozen=True)
class LabellingResult:
    """One predicted label per player and a summary table for evaluating the result."""

    players: DataFrame
    summary: DataFrame


def build_player_profiles(logs: DataFrame, **extra_aggs: str) -> DataFrame:
    """Build a ``profile`` of z-scored per-minute rates for players with at least ``MIN_MINUTES``.

    ``extra_aggs`` are SQL aggregates over all of a player's rows, including games not played.
    """
    played_filter = "FILTER (WHERE seconds > 0)"
    rate_aggs = {
        stat: f"coalesce(sum({stat}) {played_filter}, 0) * 60D / sum(seconds) {played_filter}"
        for stat in PROFILE_STATS
    }
    rates = stash(
        logs.withColumn("seconds", seconds_played())
        .groupBy("person_id")
        .agg(
            *aliased_columns(
                total_minutes=f"sum(seconds) {played_filter} / 60",
                **rate_aggs,
                **extra_aggs,
            )
        )
        .filter(f"total_minutes >= {MIN_MINUTES}")
    )
    moments = rates.selectExpr(
        *(
            f"array(avg({s}), IF(min({s}) < max({s}), stddev_pop({s}), 0))"
            for s in PROFILE_STATS
        )
    )
    z_scores = (
        f"({stat} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for stat, (mean, stddev) in zip(PROFILE_STATS, moments.first())
    )
    return rates.selectExpr("*", f"array({', '.join(z_scores)}) AS profile")


def find_similar_players(logs: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` most similar players for each profile by exact nearest-neighbour search."""
    points = build_player_profiles(logs).selectExpr(
        "person_id AS id", "profile AS point"
    )
    return nearest_neighbours(points, k).toDF(
        "person_id", "place", "similar_id", "distance"
    )


def cluster_archetypes(logs: DataFrame, k: int = 6, starts: int = 3) -> LabellingResult:
    """Cluster profiles with k-means, keeping the lowest-cost of ``starts`` random initializations.

    The summary has each cluster's size and centroid. Raises ``ArithmeticError`` if the best model
    does not converge.
    """
    profiles = build_player_profiles(logs).withColumn(
        "features", array_to_vector("profile")
    )
    k = min(k, profiles.select("profile").distinct().count())
    if k < 2:
        clustered = profiles.withColumn("archetype", F.lit(0))
    else:
        k_means = partial(
            KMeans, k=k, maxIter=MAX_STEPS, tol=0.01, predictionCol="archetype"
        )
        fit_tasks = (
            partial(k_means(seed=seed).fit, profiles) for seed in range(starts)
        )
        models = run_concurrently(logs.sparkSession, *fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter >= MAX_STEPS:
            raise ArithmeticError(
                f"The archetypes have not settled after {MAX_STEPS} steps"
            )
        clustered = best_model.transform(profiles)
    centroid_aggs = {stat: f"avg(profile[{i}])" for i, stat in enumerate(PROFILE_STATS)}
    return LabellingResult(
        clustered.select("person_id", "total_minutes", "archetype"),
        clustered.groupBy("archetype").agg(
            *aliased_columns(players="count(*)", **centroid_aggs)
        ),
    )


def infer_positions(logs: DataFrame, num_folds: int = 4) -> LabellingResult:
    """Predict every profiled player's position with Gaussian naive Bayes.

    Players are hashed by id into ``num_folds`` folds, each scored by a model trained on the others.
    A player's own label never leaks into their prediction, so the accuracy is cross-validated.
    """
    starts = f"array({', '.join(f'count_if(position = {p!r})' for p in POSITIONS)})"
    mode_idx = "IF(array_max(starts) > 0, int(array_position(starts, array_max(starts))) - 1, NULL)"
    players = build_player_profiles(logs, starts=starts).select(
        "person_id",
        array_to_vector("profile").alias("features"),
        *aliased_columns(
            known_position=f"get(array{POSITIONS}, {mode_idx})",
            fold=f"pmod(xxhash64(person_id), {num_folds:d})",
        ),
    )
    labelled = players.filter("known_position IS NOT NULL")
    fold_labels = labelled.select("fold", "known_position").distinct().collect()
    predictions = reduce(
        DataFrame.unionByName,
        (
            _predict_positions(
                labelled.filter(f"fold != {fold}"),
                players.filter(f"fold = {fold}"),
                sorted({row.known_position for row in fold_labels if row.fold != fold}),
            )
            for fold in range(num_folds)
        ),
    )
    accuracy = "avg(double(known_position = predicted_position))"
    return LabellingResult(
        predictions,
        predictions.agg(
            *aliased_columns(held_out="count(known_position)", accuracy=accuracy)
        ),
    )


def _predict_positions(
    train_df: DataFrame, players: DataFrame, positions: list[str]
) -> DataFrame:
    classes = F.lit(positions or list(POSITIONS))
    if len(positions) > 1:
        label = F.array_position(classes, F.col("known_position")) - 1
        model = NaiveBayes(modelType="gaussian", probabilityCol="", rawPredictionCol="")
        players = model.fit(train_df.withColumn("label", label)).transform(players)
    else:
        players = players.withColumn("prediction", F.lit(0))
    prediction = F.get(classes, F.col("prediction").cast("int")).alias(
        "predicted_position"
    )
    return players.select("person_id", "known_position", prediction)
