"""Ordered windows over groups of any size.

A window puts each group in one task. Here a small sample first finds the groups that are too large
for that, and rows of the sample cut them into slices. Windows run per slice, and each slice is
handed the little it needs from those before it: their totals, or their last few rows. The sample
only decides where the work is done, never the result. Without a large group the plan is the plain
window.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from boxtally.distributed.groups import top_n_per_group, look_up
from boxtally.functions.arrays import count_up_to
from boxtally.functions.expression import aliased_columns
from boxtally.session import get_shuffle_partitions

MIN_SLICE_ROWS = 2_500
SLICES_PER_TASK = 16
# Bounds the sample that is collected and the per-slice totals that are broadcast.
MAX_RANGE_BOUNDS = 20_000
# A group is large once this many sampled rows are its own: about half of a task's share.
LARGE_GROUP_HITS = 8


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in order within their groups. Each step adds columns; ``rows`` ends the chain.

    The ``order`` columns must tell a group's rows apart. The input is read more than once, so
    anything costlier than a filtered scan should be stashed first.
    """

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    descending: bool
    is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: list[str],
        order: list[str],
        descending: bool = False,
    ) -> "OrderedGroups":
        """Count and sample the rows now, and cut the groups that turn out to be large."""
        places = rows.select(*keys, *order)
        cuts = _sample_range_bounds(places, keys)
        if not cuts:
            return cls(rows, keys, order, descending, is_cut=False)
        listed = F.from_json(F.lit(f"[{','.join(cuts)}]"), ArrayType(places.schema))
        place = f"struct({', '.join(places.columns)})"
        next_cut_is_own = " AND ".join(
            f"get(_cuts, _slice).{key} <=> {key}" for key in keys
        )
        sliced = (
            rows.withColumn("_cuts", F.sort_array(listed, asc=not descending))
            .withColumn("_slice", count_up_to("_cuts", place, descending))
            .withColumn(
                "_goes_on", F.expr(f"_slice < size(_cuts) AND {next_cut_is_own}")
            )
            .drop("_cuts")
        )
        return cls(sliced, keys, order, descending, is_cut=True)

    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice", "_goes_on")

    def numbered(self, name: str) -> "OrderedGroups":
        """Number each group's rows from 1."""
        return self.running_sums(**{name: "1"})

    def running_sums(self, **terms: str) -> "OrderedGroups":
        """Sum each SQL term, which must not be null, over the row and all rows before it."""
        return self._running("sum", terms, "{own} + coalesce({earlier}, 0)")

    def running_minima(self, **terms: str) -> "OrderedGroups":
        """The least value of each SQL term in the row and all rows before it, skipping nulls."""
        return self._running("min", terms, "least({own}, {earlier})")

    def previous(self, **values: str) -> "OrderedGroups":
        """Each SQL value as it is in the row before; null in a group's first row."""
        lags = {name: F.expr(f"lag({value})") for name, value in values.items()}
        return self._looking_back(1, lags, lambda window: window)

    def trailing(self, span: int, **aggregates: str) -> "OrderedGroups":
        """Each SQL aggregate over the last ``span`` rows, the row itself included."""
        columns = {name: F.expr(aggregate) for name, aggregate in aggregates.items()}
        return self._looking_back(
            span - 1, columns, lambda window: window.rowsBetween(1 - span, 0)
        )

    def _window(self) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        parts = [*self.keys, "_slice"] if self.is_cut else self.keys
        return Window.partitionBy(*parts).orderBy(*map(direction, self.order))

    def _running(
        self, aggregate: str, terms: dict[str, str], merge: str
    ) -> "OrderedGroups":
        so_far = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {name: f"{aggregate}({term})" for name, term in terms.items()}
        own = self.sliced.withColumns(
            {n: F.expr(t).over(so_far) for n, t in totals.items()}
        )
        if not self.is_cut:
            return replace(self, sliced=own)
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice"
        carried = {
            f"_earlier_{name}": f"{aggregate}({name}) OVER ({window})" for name in terms
        }
        before_each_cut = (
            self.sliced.filter("_goes_on")
            .groupBy(*self.keys, "_slice")
            .agg(*aliased_columns(**totals))
            .select(*self.keys, *aliased_columns(**carried, _slice="_slice + 1"))
        )
        whole = {
            name: F.expr(merge.format(own=name, earlier=f"_earlier_{name}"))
            for name in terms
        }
        joined = look_up(own, F.broadcast(before_each_cut), [*self.keys, "_slice"])
        return replace(self, sliced=joined.withColumns(whole).drop(*carried))

    def _looking_back(
        self,
        reach: int,
        columns: dict[str, Column],
        frame: Callable[[WindowSpec], WindowSpec],
    ) -> "OrderedGroups":
        window = frame(self._window())
        windowed = {name: column.over(window) for name, column in columns.items()}
        if not self.is_cut or reach == 0:
            return replace(self, sliced=self.sliced.withColumns(windowed))
        # A slice holds at least its own cut, so a row is never needed more than `reach` slices on.
        direction = "ASC" if self.descending else "DESC"
        backwards = ", ".join(f"{name} {direction}" for name in self.order)
        tails = top_n_per_group(
            self.sliced.filter("_goes_on"), [*self.keys, "_slice"], backwards, reach
        )
        borrowers = F.expr(f"explode(sequence(_slice + 1, _slice + {reach}))")
        lent = tails.withColumn("_slice", borrowers)
        padded = self.sliced.withColumn("_own", F.lit(True)).unionByName(
            lent.withColumn("_own", F.lit(False))
        )
        return replace(
            self, sliced=padded.withColumns(windowed).filter("_own").drop("_own")
        )


def _sample_range_bounds(places: DataFrame, keys: list[str]) -> list[str]:
    """Sampled rows of the large groups, as JSON; at most ``MAX_CUTS`` of them."""
    total = places.count()
    wanted = SLICES_PER_TASK * get_shuffle_partitions(places.sparkSession)
    size = min(wanted, total // MIN_SLICE_ROWS, MAX_RANGE_BOUNDS)
    if size < LARGE_GROUP_HITS:
        return []
    sample = (
        places.sample(size / total, seed=0)
        .select(
            *aliased_columns(
                owner=f"to_json(struct({', '.join(keys)}))", cut="to_json(struct(*))"
            )
        )
        .orderBy(F.xxhash64("cut"))
        .limit(size)
        .collect()
    )
    hits = Counter(row.owner for row in sample)
    return sorted({row.cut for row in sample if hits[row.owner] >= LARGE_GROUP_HITS})
