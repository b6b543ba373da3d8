"""Data quality reports on stats API responses, to catch problems before they break a load."""

from pyspark.sql import DataFrame

from boxtally.distributed.ordered import OrderedGroups
from boxtally.functions.expression import aliased_columns
from boxtally.operators.responses import (
    KNOWN_FIELDS,
    deduplicate_fetches,
    parse_responses,
)
from boxtally.sources.scratch import stash


def find_response_problems(responses: DataFrame) -> DataFrame:
    """Return failed or incomplete fetches with their raw payloads.

    ``recovered_by`` is the ID of the next complete fetch of the same game.
    """
    classified_fetches = parse_responses(deduplicate_fetches(responses)).selectExpr(
        "fetch_id",
        "game_id",
        "fetched_at",
        "problem",
        "error",
        "IF(problem IS NULL, NULL, payload) AS payload",
    )
    return (
        OrderedGroups.of(
            stash(classified_fetches), ["game_id"], ["fetch_id"], descending=True
        )
        .running_minima(recovered_by="IF(problem IS NULL, fetch_id, NULL)")
        .rows()
        .filter("problem IS NOT NULL")
    )


def detect_field_drift(responses: DataFrame) -> DataFrame:
    """Report each spelling of a player field with its counts and first and last seen times.

    Player objects in a response almost always share a schema, so aggregate by schema first and
    explode only the distinct schemas.
    """
    fields = "map_keys(player)"
    has_null = "exists(map_values(player), cell -> cell IS NULL)"
    null_fields = (
        f"IF({has_null}, filter({fields}, name -> player[name] IS NULL), array())"
    )
    schema_counts = (
        parse_responses(deduplicate_fetches(responses))
        .selectExpr("fetch_id", "fetched_at", "explode_outer(players) AS player")
        .select(
            "fetch_id",
            "fetched_at",
            *aliased_columns(fields=fields, null_fields=null_fields),
        )
        .groupBy("fetch_id", "fetched_at", "fields", "null_fields")
        .agg(*aliased_columns(objects="count(*)"))
    )
    return (
        schema_counts.selectExpr(
            "* EXCEPT (fields)", "explode(array_distinct(fields)) AS field"
        )
        .groupBy("field")
        .agg(
            *aliased_columns(
                known=f"array_contains({KNOWN_FIELDS}, lower(field))",
                objects="sum(objects)",
                null_values="sum(IF(array_contains(null_fields, field), objects, 0))",
                responses="count(DISTINCT fetch_id)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
            )
        )
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Count daily fetch attempts and outcomes, deduplicated by fetch ID. Supports streaming."""
    return (
        parse_responses(responses)
        .selectExpr(
            "fetch_id",
            "date(fetched_at) AS fetch_date",
            "problem",
            "size(players) AS objects",
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("fetch_date")
        .agg(
            *aliased_columns(
                attempts="count(*)",
                failed="count_if(problem = 'failed')",
                corrupt="count_if(problem = 'corrupt')",
                no_players="count_if(problem = 'empty')",
                player_objects="sum(objects)",
            )
        )
    )
