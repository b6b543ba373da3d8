"""Warehouse tables that the jobs maintain under a single root directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from boxtally.operators.validation import VIOLATION_SCHEMA
from boxtally.schema import (
    BIGINT,
    DATE,
    GAME_LOGS,
    STAGED_ROWS,
    TEXT,
    TIMESTAMP,
    struct,
)
from boxtally.sources.data_folder import open_game_log_table
from boxtally.sources.scratch import create_scratch_folder
from boxtally.sources.table import Table

LEAGUE_SEASON_PARTITIONING = {"league_id": "league_id", "season": "season"}
RUN_PARTITIONING = {"run": "run"}

FETCH_ERRORS_SCHEMA = struct(
    fetch_id=BIGINT, game_id=TEXT, fetched_at=TIMESTAMP, problem=TEXT, error=TEXT
)
MISSING_GAMES_SCHEMA = struct(game_id=TEXT)
MERGE_ACTIONS_SCHEMA = struct(game_id=TEXT, person_id=BIGINT, action=TEXT)
QUARANTINE_SCHEMA = StructType(
    [*STAGED_ROWS, *struct(faults=ArrayType(VIOLATION_SCHEMA))]
)
VIOLATIONS_SCHEMA = StructType(
    [
        *struct(
            league_id=TEXT, season=TEXT, game_id=TEXT, person_id=BIGINT, fetch_id=BIGINT
        ),
        *VIOLATION_SCHEMA,
    ]
)
RUN_LOG_SCHEMA = struct(
    run_date=DATE,
    start_date=DATE,
    games=BIGINT,
    status=TEXT,
    rows_loaded=BIGINT,
    total_records=BIGINT,
    unique_games=BIGINT,
    unique_players=BIGINT,
)


class RunRecords(Table):
    """An audit table partitioned by run. A rerun overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, shape: StructType) -> None:
        super().__init__(spark, path, shape, RUN_PARTITIONING)

    def record(self, run: str, df: DataFrame) -> None:
        """Overwrite the run's partition with ``df``."""
        self.replace_sections(df.withColumn("run", F.lit(run)), [{"run": run}])

    def has_rows(self, run: str) -> bool:
        """Check whether the run recorded any rows, without scanning the data."""
        return {"run": run} in self.sections()

    def of(self, run: str) -> DataFrame:
        """Read the rows recorded for the run."""
        return self.read_sections([{"run": run}])


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, each created on its first write."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that exists for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    @cached_property
    def game_logs(self) -> Table:
        """One league's stat lines, one row per game and player."""
        return open_game_log_table(self.spark, self.root)

    @cached_property
    def league_logs(self) -> Table:
        """Stat lines for all leagues, partitioned by the league and season of the game listing."""
        path = self.path("league_logs")
        return Table(
            self.spark,
            path,
            GAME_LOGS,
            LEAGUE_SEASON_PARTITIONING,
            sort_by=["person_id"],
        )

    @cached_property
    def fetch_errors(self) -> RunRecords:
        """Failed and unreadable responses that a load skipped."""
        return RunRecords(self.spark, self.path("fetch_errors"), FETCH_ERRORS_SCHEMA)

    @cached_property
    def violations(self) -> RunRecords:
        """Validation failures that caused a load to be rejected."""
        return RunRecords(self.spark, self.path("violations"), VIOLATIONS_SCHEMA)

    @cached_property
    def missing_games(self) -> RunRecords:
        """Games that were still missing after a catch-up load."""
        return RunRecords(self.spark, self.path("missing_games"), MISSING_GAMES_SCHEMA)

    @cached_property
    def quarantine(self) -> RunRecords:
        """Rejected staged rows, stored as received with their validation errors."""
        return RunRecords(self.spark, self.path("quarantine"), QUARANTINE_SCHEMA)

    @cached_property
    def merge_actions(self) -> RunRecords:
        """Per-key outcomes of merges (inserted, updated) and repairs (repaired, unresolved)."""
        return RunRecords(self.spark, self.path("merge_actions"), MERGE_ACTIONS_SCHEMA)

    @cached_property
    def run_log(self) -> RunRecords:
        """One row for each daily run."""
        return RunRecords(self.spark, self.path("run_log"), RUN_LOG_SCHEMA)

    @property
    def landing(self) -> str:
        """The landing directory where live loads record every request and its response."""
        return self.path("landing/box_scores")

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table and read it back."""
        table = Table(self.spark, self.path(f"reports/{name}"), df.schema)
        table.replace(df)
        return table.read()

    def report(self, name: str) -> DataFrame:
        """Read the latest published version of a report."""
        return Table.open(self.spark, self.path(f"reports/{name}")).read()
