"""Readers for the folder of input tables that every plan runs against."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxtally import schema
from boxtally.functions.dates import month_of, season_of
from boxtally.sources.files import Folder
from boxtally.sources.landing import read_with_schema
from boxtally.sources.table import Table

MONTH_PARTITIONING = {
    "season": f"coalesce({season_of.sql()}, 'unknown')",
    "game_month": f"coalesce({month_of.sql()}, 'unknown')",
}


def open_game_log_table(spark: SparkSession, root: str) -> Table:
    """Open the game-log table, partitioned by season and month, with each file sorted by player."""
    return Table(
        spark,
        f"{root}/game_logs",
        schema.GAME_LOGS,
        MONTH_PARTITIONING,
        sort_by=["person_id"],
    )


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each input as a file or subfolder named ``<name>.<format>``."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def location(self, name: str) -> str:
        """Return the expected path of an input."""
        return f"{self.path}/{name}.{self.file_format}"

    def has(self, name: str) -> bool:
        """Return whether an input exists."""
        return bool(
            Folder(self.spark, self.path).matching(f"{name}.{self.file_format}")
        )

    def game_logs(self, missing_ok: bool = False) -> DataFrame:
        """Read previously loaded stat lines, one row per game and player.

        If there is no ``player_game_logs`` input, treat the folder as a warehouse and read its
        game-log table.
        """
        if self.has("player_game_logs"):
            return self._read("player_game_logs", schema.GAME_LOGS)
        table = open_game_log_table(self.spark, self.path)
        if not missing_ok and table.version().number == 0:
            raise FileNotFoundError(f"No game logs in {self.path}")
        return table.read()

    def game_list(self) -> DataFrame:
        """Read the games of all leagues and seasons, usually one row per game and team."""
        return self._read("game_list", schema.GAME_LIST)

    def box_scores(self) -> DataFrame:
        """Read all box-score fetch attempts, each with its JSON payload or error."""
        return self._read("box_scores", schema.BOX_SCORES)

    def staged_rows(self) -> DataFrame:
        """Read new and corrected stat lines, with their values as raw strings."""
        return self._read("staged_rows", schema.STAGED_ROWS)

    def stat_requests(self) -> DataFrame:
        """Read stats page requests, each with a player, start date and opponent."""
        return self._read("stat_requests", schema.STAT_REQUESTS)

    def search_terms(self) -> DataFrame:
        """Read the terms that visitors entered in the player search."""
        return self._read("search_terms", schema.SEARCH_TERMS)

    def _read(self, name: str, input_schema: StructType) -> DataFrame:
        return read_with_schema(
            self.spark, self.location(name), input_schema, self.file_format
        )
