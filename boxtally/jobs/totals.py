"""Maintain season totals incrementally as new and corrected stat lines arrive."""

from pyspark.sql import DataFrame

from boxtally.distributed.groups import filter_by_keys, filter_by_range
from boxtally.functions.expression import aliased_columns
from boxtally.operators.cleaning import deduplicate_lines
from boxtally.operators.seasons import MAIN_STATS, aggregate_by_player_season
from boxtally.operators.validation import validate_staged_rows, get_valid_rows
from boxtally.schema import BIGINT, DATE, INT, PRIMARY_KEY, TEXT, struct
from boxtally.sources.keyed_table import KeyedTable
from boxtally.sources.scratch import workspace

PLAYER_SEASON_KEY = ["person_id", "season"]
SUM_COLUMNS = ["games", *MAIN_STATS]
TOTALS = struct(person_id=BIGINT, season=TEXT, **dict.fromkeys(SUM_COLUMNS, BIGINT))
COUNTED_LINES_SCHEMA = struct(
    game_id=TEXT,
    person_id=BIGINT,
    line_id=BIGINT,
    game_date=DATE,
    **dict.fromkeys(MAIN_STATS, INT),
)
LINE_CHANGES_SCHEMA = struct(
    game_id=TEXT,
    person_id=BIGINT,
    new=COUNTED_LINES_SCHEMA,
    old=COUNTED_LINES_SCHEMA,
    step=INT,
)


class SeasonTotals:
    """Per-player season totals, initialized from ``base_rows`` and updated by staged batches.

    Applied stat lines are stored alongside the totals so that they can be retracted when a newer
    version arrives. ``base_rows`` must not change once the totals have been built.
    """

    def __init__(self, path: str, base_rows: DataFrame) -> None:
        spark = base_rows.sparkSession
        self._base = base_rows.selectExpr("*", "bigint(NULL) AS line_id").select(
            COUNTED_LINES_SCHEMA.names
        )
        self._totals = KeyedTable(spark, f"{path}/totals", TOTALS, PLAYER_SEASON_KEY)
        self._counted = KeyedTable(
            spark, f"{path}/counted_lines", LINE_CHANGES_SCHEMA, PRIMARY_KEY
        )

    def read(self) -> DataFrame:
        """Return the current totals, excluding seasons whose games were all retracted."""
        return self._totals.read().filter("games > 0")

    def build(self) -> None:
        """Compute the initial totals from the base rows, unless they already exist."""
        if self._totals.last_step() is None:
            self._totals.upsert(
                _compute_signed_totals(self._base.selectExpr("*", "1 AS sign")), step=0
            )

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of stat lines to the totals, retracting the versions they supersede.

        Batches may arrive out of order or more than once. Lines are written before totals, so if
        an attempt fails between the two writes, the next call completes it first.
        """
        self.build()
        step = self._totals.last_step() + 1
        if self._counted.last_step() == step:
            self._move_totals(self._counted.read().filter(f"step = {step}"), step)
            step += 1
        valid_lines = get_valid_rows(validate_staged_rows(batch)).select(
            COUNTED_LINES_SCHEMA.names
        )
        with workspace(batch.sparkSession) as materialize:
            changes = materialize(
                self._swaps(materialize(deduplicate_lines(valid_lines)))
            )
            self._counted.upsert(changes.selectExpr("*", f"{step} AS step"), step)
            self._move_totals(changes, step)

    def _swaps(self, incoming_lines: DataFrame) -> DataFrame:
        """Pair each incoming line (``new``) with any ``old`` version, dropping stale lines."""
        applied_lines = self._counted.read(keys=incoming_lines).select("new.*")
        base_lines = filter_by_range(self._base, incoming_lines, "game_id")
        existing_lines = filter_by_keys(
            base_lines, incoming_lines, PRIMARY_KEY
        ).unionByName(applied_lines)
        return (
            incoming_lines.selectExpr(*PRIMARY_KEY, "struct(*) AS new")
            .join(
                deduplicate_lines(existing_lines).selectExpr(
                    *PRIMARY_KEY, "struct(*) AS old"
                ),
                PRIMARY_KEY,
                "left",
            )
            .filter("old.line_id IS NULL OR old.line_id < new.line_id")
        )

    def _move_totals(self, changes: DataFrame, step: int) -> None:
        signed_lines = changes.selectExpr("stack(2, new, 1, old, -1) AS (line, sign)")
        deltas = _compute_signed_totals(signed_lines.select("line.*", "sign"))
        sum_exprs = aliased_columns(**{name: f"sum({name})" for name in SUM_COLUMNS})
        deltas_and_totals = deltas.unionByName(self._totals.read(keys=deltas))
        self._totals.upsert(
            deltas_and_totals.groupBy(PLAYER_SEASON_KEY).agg(*sum_exprs), step
        )


def _compute_signed_totals(lines: DataFrame) -> DataFrame:
    sum_exprs = {
        stat: f"coalesce(sum(bigint(sign) * {stat}), 0)" for stat in MAIN_STATS
    }
    return aggregate_by_player_season(lines, games="sum(sign)", **sum_exprs)
