"""Ridge regression on a matchup graph, solved with the conjugate gradient method on DataFrames.

Opponent-adjusted ratings form a linear system with one equation per node::

    (penalty + total weight of its edges) * value - sum(weight * neighbour's value) = target

The solver uses the preconditioned variant of Chronopoulos and Gear (1989), which computes both
inner products in one pass. Each iteration therefore reads the edges once and returns only four
scalars to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from boxtally.distributed import groups
from boxtally.functions.expression import aliased_columns
from boxtally.session import get_shuffle_partitions
from boxtally.sources.scratch import Materializer, make_rolling_materializer, workspace

MAX_STEPS = 500

Join = Callable[[DataFrame], DataFrame]


def solve_ridge(edges: DataFrame, penalty: float, tolerance: str) -> DataFrame:
    """Return the solved ``value`` of each ``node``, with its total ``weight`` and ``target``.

    ``edges`` has ``node``, ``neighbour``, ``weight`` and ``target``, with every edge present in
    both directions. ``tolerance`` is a SQL expression for the maximum error in a ``value``. The
    bound is guaranteed: the matrix is diagonally dominant by a margin of ``penalty``, so no error
    exceeds the largest residual divided by ``penalty``.
    """
    with workspace(edges.sparkSession) as materialize:
        edges = materialize(edges)
        with _neighbour_join(edges, materialize) as join_edges:
            return _run_conjugate_gradient(edges, join_edges, penalty, tolerance)


@contextmanager
def _neighbour_join(edges: DataFrame, keep: Materializer) -> Iterator[Join]:
    """Yield a function that joins values to the edges on ``neighbour`` without reshuffling edges.

    Values for hubs (high-degree nodes) are broadcast; the degree threshold limits how many hubs
    there can be. In a small graph, all values are broadcast. Otherwise the remaining edges are
    repartitioned by neighbour once and cached.
    """
    degrees_df = edges.groupBy("neighbour").count()
    num_nodes, num_edges = degrees_df.selectExpr("count(*)", "sum(count)").first()
    if num_nodes <= groups.MAX_BROADCAST_ROWS:
        yield lambda values_df: edges.join(F.broadcast(values_df), "neighbour")
        return
    hubs_df = F.broadcast(
        keep(degrees_df.filter(F.col("count") * groups.MAX_BROADCAST_ROWS > num_edges))
    )
    hub_edges_df = keep(edges.join(hubs_df, "neighbour", "left_semi"))
    non_hub_edges_df = edges.join(hubs_df, "neighbour", "left_anti")
    non_hub_edges_df = non_hub_edges_df.repartition(
        get_shuffle_partitions(edges.sparkSession), "neighbour"
    ).persist()

    def join_edges(values_df: DataFrame) -> DataFrame:
        hub_values_df = F.broadcast(values_df.join(hubs_df, "neighbour", "left_semi"))
        non_hub_joined_df = non_hub_edges_df.join(
            values_df.hint("shuffle_hash"), "neighbour"
        )
        return hub_edges_df.join(hub_values_df, "neighbour").unionByName(
            non_hub_joined_df
        )

    try:
        non_hub_edges_df.count()
        yield join_edges
    finally:
        non_hub_edges_df.unpersist()


def _run_conjugate_gradient(
    edges: DataFrame, join_edges: Join, penalty: float, tolerance: str
) -> DataFrame:
    materialize = make_rolling_materializer(edges.sparkSession)
    state_df = edges.groupBy("node").agg(
        *aliased_columns(
            weight="sum(weight)",
            target="sum(target)",
            diagonal=f"sum(weight) + {float(penalty)}D",
            value="0D",
            residual="double(sum(target))",
            direction="0D",
            direction_image="0D",
        )
    )
    metric_cols = aliased_columns(
        energy="sum(residual * residual / diagonal)",
        curvature="sum(image * residual / diagonal)",
        worst="max(abs(residual))",
        allowed=f"min(double({tolerance}))",
    )
    prev_energy = prev_step_size = None
    for _ in range(MAX_STEPS):
        observation = Observation()
        observed_df = _with_matvec_product(state_df, join_edges).observe(
            observation, *metric_cols
        )
        state_df = materialize(observed_df)
        metrics = observation.get
        if not metrics["energy"] or metrics["worst"] / penalty <= metrics["allowed"]:
            return state_df.select("node", "weight", "target", "value")
        energy = metrics["energy"]
        curvature = metrics["curvature"]
        beta = 0.0
        if prev_energy:
            beta = energy / prev_energy
            curvature -= beta * energy / prev_step_size
        prev_energy = energy
        prev_step_size = energy / curvature
        state_df = _update_state(state_df, beta, prev_step_size)
    raise ArithmeticError(f"No solution within the tolerance after {MAX_STEPS} steps")


def _with_matvec_product(state_df: DataFrame, join_edges: Join) -> DataFrame:
    """Add ``image``, the product of the system matrix and the Jacobi-preconditioned residual."""
    preconditioned_df = state_df.selectExpr(
        "node AS neighbour", "residual / diagonal AS scaled"
    )
    neighbour_sums_df = (
        join_edges(preconditioned_df)
        .groupBy("node")
        .agg(*aliased_columns(pull="sum(weight * scaled)"))
    )
    return neighbour_sums_df.join(state_df, "node").selectExpr(
        "* EXCEPT (pull)", "residual - pull AS image"
    )


def _update_state(state_df: DataFrame, beta: float, step_size: float) -> DataFrame:
    direction = f"(residual / diagonal + {beta!r}D * direction)"
    direction_matvec = f"(image + {beta!r}D * direction_image)"
    return state_df.selectExpr(
        "node",
        "weight",
        "target",
        "diagonal",
        f"value + {step_size!r}D * {direction} AS value",
        f"residual - {step_size!r}D * {direction_matvec} AS residual",
        f"{direction} AS direction",
        f"{direction_matvec} AS direction_image",
    )
