"""Fetch from a remote source on the executors, under a job-wide rate limit."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxtally.schema import BOX_SCORES, TEXT, TIMESTAMP, struct
from boxtally.sources.files import Folder
from boxtally.sources.landing import read_with_schema

# Called with the values of one request; returns the response text or raises. Must be idempotent,
# because Spark retries the tasks of a lost executor.
Source = Callable[..., str | None]

RESPONSES_PER_BATCH = 200


@dataclass(frozen=True)
class Pace:
    """A limit of one successful request per ``pause`` seconds across all ``connections``."""

    pause: float = 0.1
    connections: int = 8


def fetch_all(
    requests: DataFrame, source: Source, rate_limit: Pace = Pace()
) -> DataFrame:
    """Call ``source`` once per row.

    Return the first input column plus ``fetched_at``, ``error`` and ``payload``. A failure is
    recorded in its row and not retried. Every action on the result repeats the requests, so write
    it out before using it.
    """
    key_field = requests.schema[0]
    delay_seconds = rate_limit.pause * rate_limit.connections
    output_schema = StructType(
        [key_field, *struct(fetched_at=TIMESTAMP, error=TEXT, payload=TEXT)]
    )

    def fetch_one(request: dict) -> tuple[datetime, bytes | None, bytes | None]:
        """Fetch one response, encoding it here so an encoding error fails only this request."""
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            payload = source(*request.values())
            if not isinstance(payload, str | None):
                raise TypeError(f"The answer is {type(payload).__name__}, not text")
            payload = None if payload is None else payload.encode()
        except Exception as exc:
            return fetched_at, str(exc).encode(errors="backslashreplace"), None
        time.sleep(delay_seconds)
        return fetched_at, None, payload

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, RESPONSES_PER_BATCH)
                results = zip(*map(fetch_one, chunk.to_pylist()))
                columns = map(
                    pa.array, results, (pa.timestamp("us"), pa.string(), pa.string())
                )
                yield pa.record_batch([chunk.column(0), *columns], output_schema.names)

    return requests.repartition(rate_limit.connections, key_field.name).mapInArrow(
        fetch_partition, output_schema
    )


def land_box_scores(
    game_ids: DataFrame, source: Source, landing_path: str, rate_limit: Pace = Pace()
) -> DataFrame:
    """Fetch each game, append responses and errors to ``landing_path``, and return the new rows.

    The new rows get higher fetch ids than any existing row.
    """
    spark = game_ids.sparkSession
    max_fetch_id = 0
    if Folder(spark, landing_path).last_matching("*.parquet"):
        max_fetch_id = (
            read_with_schema(spark, landing_path, BOX_SCORES)
            .agg(F.max("fetch_id"))
            .first()[0]
            or 0
        )
    responses_df = fetch_all(game_ids, source, rate_limit)
    with_ids_df = responses_df.withColumn(
        "fetch_id", F.monotonically_increasing_id() + max_fetch_id + 1
    )
    with_ids_df.select(BOX_SCORES.names).write.parquet(landing_path, mode="append")
    return read_with_schema(spark, landing_path, BOX_SCORES).filter(
        F.col("fetch_id") > max_fetch_id
    )
