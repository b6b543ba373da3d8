"""Label and reshape results for display on the stats page."""

from pyspark.sql import DataFrame

from boxtally.schema import MEASURE_LABELS, STORED_MEASURES

# Game log columns mapped to their headings, in display order.
LOG_HEADINGS = {
    "game_date": "Date",
    "team": "Team",
    "opponent_tricode": "Opponent",
    **{name: MEASURE_LABELS[name] for name in [*STORED_MEASURES, "minutes_pg"]},
}


def format_game_log(log_df: DataFrame) -> DataFrame:
    """Apply display headings to a ``game_log`` and sort by player, most recent game first."""
    display_cols = (f"{name} AS `{heading}`" for name, heading in LOG_HEADINGS.items())
    return log_df.selectExpr("person_id", "game_number", *display_cols).orderBy(
        "person_id", "game_number"
    )


def label_columns(averages: DataFrame) -> DataFrame:
    """Rename measure columns to their display labels, leaving other columns unchanged."""
    return averages.withColumnsRenamed(MEASURE_LABELS)


def unpivot_averages(averages: DataFrame) -> DataFrame:
    """Unpivot each row of averages into twenty rows of ``stat``, ``stat_position`` and ``avg``."""
    id_cols = [name for name in averages.columns if name not in MEASURE_LABELS]
    stack_args = ", ".join(
        f"'{label}', {position}, {name}"
        for position, (name, label) in enumerate(MEASURE_LABELS.items(), start=1)
    )
    stack_sql = (
        f"stack({len(MEASURE_LABELS)}, {stack_args}) AS (stat, stat_position, avg)"
    )
    return averages.selectExpr(*id_cols, stack_sql)
