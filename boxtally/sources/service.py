"""Client for the remote statistics service: a game list per season and a box score per game."""

import urllib.parse
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.schema import GAME_LIST
from boxtally.sources.fetch import Pace, Source, fetch_all, land_box_scores
from boxtally.sources.scratch import stash


def make_http_source(
    url_template: str, headers: Mapping[str, str] | None = None, timeout: float = 60
) -> Source:
    """Build a source that fills a URL's ``{}`` placeholders with request values and fetches it."""

    def fetch(*values: object) -> str:
        url = url_template.format(
            *(urllib.parse.quote(str(value), safe="") for value in values)
        )
        request = urllib.request.Request(url, headers=dict(headers or {}))
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode(response.headers.get_content_charset("utf-8"))

    return fetch


class Service(Protocol):
    """The service interface for live loads, backed by a remote API or recorded responses."""

    def list_games(self, spark: SparkSession, league_id: str, season: str) -> DataFrame:
        """Return a season's complete game list, or raise if it is unavailable."""

    def land_box_scores(self, game_ids: DataFrame, landing_path: str) -> DataFrame:
        """Fetch each game once, append the responses to ``landing_path``, and return them."""


@dataclass(frozen=True)
class RemoteService:
    """A rate-limited client for the remote service.

    ``game_list`` takes a league, a season and a page number from 1 to ``pages``, and returns a JSON
    array of games. ``box_score`` takes a game id and returns that game's payload.
    """

    game_list: Source
    box_score: Source
    pages: int = 1
    pace: Pace = Pace()

    def list_games(self, spark: SparkSession, league_id: str, season: str) -> DataFrame:
        """Fetch a season's game list. Raise ``OSError`` on a missing page to avoid losing games."""
        request_columns = {"league_id": F.lit(league_id), "season": F.lit(season)}
        requests = (
            spark.range(1, self.pages + 1)
            .withColumns(request_columns)
            .select(*request_columns, "id")
        )
        games_expr = "from_json(payload, 'array<map<string, string>>') AS games"
        pages_df = stash(
            fetch_all(requests, self.game_list, self.pace).selectExpr(
                "error", games_expr
            )
        )
        if failed_page := pages_df.filter("games IS NULL").first():
            raise OSError(
                f"No game list for {league_id} {season}: {failed_page.error or 'unreadable'}"
            )
        return (
            pages_df.selectExpr("explode(games) AS game")
            .selectExpr("transform_keys(game, (name, value) -> lower(name)) AS game")
            .selectExpr(
                "game.game_id",
                "game.game_date",
                "try_cast(game.team_id AS long) team_id",
            )
            .withColumns(request_columns)
            .select(GAME_LIST.names)
        )

    def land_box_scores(self, game_ids: DataFrame, landing_path: str) -> DataFrame:
        """Fetch the games' box scores into ``landing_path`` and return the responses."""
        return land_box_scores(game_ids, self.box_score, landing_path, self.pace)
