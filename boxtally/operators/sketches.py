"""Distinct counts and quantiles computed from mergeable sketches and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import look_up
from boxtally.distributed.ordered import OrderedGroups
from boxtally.functions.dates import month_of, season_label, season_of, season_year
from boxtally.functions.expression import aliased_columns
from boxtally.functions.measures import measure_value
from boxtally.operators.game_log import filter_played_games
from boxtally.schema import MEASURES
from boxtally.sources.scratch import stash

# HyperLogLog sketches with 2 ** 14 buckets: at most 16 KB, with a standard error below 1%.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)


def build_monthly_sketches(logs: DataFrame) -> DataFrame:
    """Build monthly row counts and game and player HLL sketches. Undated rows get a null month."""
    # HLL sketches ignore empty strings, so hash the game IDs first.
    return logs.groupBy(*aliased_columns(month="trunc(game_date, 'month')")).agg(
        *aliased_columns(
            total_records="count(*)",
            games=f"hll_sketch_agg(xxhash64(game_id), {SKETCH_BITS})",
            players=f"hll_sketch_agg(person_id, {SKETCH_BITS})",
        )
    )


def estimate_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up ``build_monthly_sketches`` output into monthly, per-season and overall counts."""
    periods_sql = (
        f"'month', {month_of.sql('month')}, 'season', {season_of.sql('month')}"
    )
    count_exprs = aliased_columns(
        total_records="coalesce(sum(total_records), 0)",
        unique_games="hll_sketch_estimate(hll_union_agg(games))",
        unique_players="hll_sketch_estimate(hll_union_agg(players))",
    )
    return (
        monthly_sketches.filter("month IS NOT NULL")
        .selectExpr("*", f"stack(2, {periods_sql}) AS (level, period)")
        .groupBy("level", "period")
        .agg(*count_exprs)
        .unionByName(
            monthly_sketches.agg(
                *aliased_columns(level="'all'", period="'all'"), *count_exprs
            )
        )
    )


def estimate_active_players(logs: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct players who played in the ``days`` days ending on each game date."""
    daily_sketches = (
        filter_played_games(logs)
        .groupBy(*aliased_columns(day="game_date"))
        .agg(
            *aliased_columns(
                lines="count(*)", players=f"hll_sketch_agg(person_id, {SKETCH_BITS})"
            )
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(day, date_add(day, {days - 1:d}))) AS game_date"
        )
        .groupBy("game_date")
        .agg(
            *aliased_columns(
                played_rows="sum(lines) FILTER (WHERE day = game_date)",
                active_players="hll_sketch_estimate(hll_union_agg(players))",
            )
        )
        .filter("played_rows IS NOT NULL")
    )


def compute_stat_quantiles(
    logs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute per-season quantiles of every measure over played games.

    Measures have low cardinality, so this uses a histogram of value counts, which is exact and
    faster to build than a quantile sketch.
    """
    group_keys = ["season", "nth"]
    measures_sql = ", ".join(f"double({measure_value.sql(name)})" for name in MEASURES)
    histogram = stash(
        filter_played_games(logs)
        .select(
            *aliased_columns(
                season=season_year.sql(), measures=f"array({measures_sql})"
            )
        )
        .selectExpr("season", "posexplode_outer(measures) AS (nth, value)")
        .filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(*aliased_columns(ties="count(*)"))
    )
    group_sizes = histogram.groupBy(group_keys).agg(
        *aliased_columns(value_count="sum(ties)")
    )
    cumulative = (
        OrderedGroups.of(histogram, group_keys, ["value"])
        .running_sums(at_most="ties")
        .rows()
    )
    target_rank = "greatest((percent * value_count + 99) div 100, 1)"
    return (
        look_up(cumulative, group_sizes, group_keys)
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(f"{target_rank} BETWEEN at_most - ties + 1 AND at_most")
        .selectExpr(
            f"{season_label.sql('season')} AS season",
            f"get(array{tuple(MEASURES)}, nth) AS stat",
            "percent",
            "value_count",
            "value",
        )
    )
