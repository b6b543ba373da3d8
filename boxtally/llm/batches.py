"""Working on Arrow batches of bounded size with NumPy.

Rows of varying length are held as one flat array and their *offsets*: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 8 << 20


def batch_udf(
    function: Callable[[pa.Array], pa.Array], returns: str, limit: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """An Arrow function that hands ``function`` at most ``limit`` bytes of text at a time.

    For a column of arrays the limit counts elements. A longer value is handed over alone.

    Spark holds several copies of each batch that it sends to Python, all outside its heap. So those
    batches are made small too, unless the session has chosen their size itself.
    """
    settings = SparkSession.active().conf
    settings.set(TRANSFER_SETTING, settings.get(TRANSFER_SETTING, str(TRANSFER_BYTES)))

    def in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slice_by_weight(get_lengths(batch), limit):
                yield function(batch[part])
        # The worker lives on, and what it keeps is lost to the executor's other tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    in_batches.__name__ = function.__name__
    return F.arrow_udf(in_batches, returns)


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        yield from (
            batch[part] for part in slice_by_weight(get_lengths(batch[text]), limit)
        )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``, or else hold a single item."""
    totals = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def get_lengths(values: pa.Array) -> np.ndarray:
    """The bytes of each text or the elements of each array; none for a null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Running totals, from zero to the sum of all."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row to which each element of the flat array belongs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(flat: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow array with one list for each row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, and their offsets. The bytes are not copied."""
    wide = texts.cast(pa.large_string())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts without nulls, and their offsets."""
    joined = str(utf8_bytes(texts)[0].data, "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
