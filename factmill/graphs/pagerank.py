"""Weighted PageRank, run to convergence with delta propagation.

Teleportation and the scores of dangling nodes are distributed uniformly over all nodes. Scores are therefore
proportional to the solution of ``mass = 1 + damping * inflow(mass)``, which needs no global sum while iterating. Every
node first propagates a unit of mass, and from then on only the delta it has just received. Nodes with negligible deltas
become inactive, so soon only the edges in or downstream of cycles carry updates.

Deltas on cycles decay slowly but predictably. Every few rounds, their remaining contribution is therefore extrapolated
by least squares and applied in one step, as in restarted GMRES (Saad and Schultz, 1986).
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmill.plans.skew import skew_join
from factmill.plans.workspace import materialize_and_clean_up, written

# The steps of a round share one query plan and one shuffle of the edges. An even count damps oscillation on 2-cycles.
_STEPS_PER_ROUND = 4
_ROUNDS_PER_EXTRAPOLATION = 5
# Deltas are pruned only below this fraction of the tolerance, because the pruning error accumulates across rounds.
_NEGLIGIBLE_FRACTION = 0.01


def _propagate_deltas(transitions: DataFrame, deltas: DataFrame) -> DataFrame:
    return skew_join(transitions, deltas, ["node"]).selectExpr(
        "target AS node", "change * share AS change"
    )


def _sum_deltas(*deltas: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("node")
        .agg(F.sum("change").alias("change"))
    )


def _linear_combination(coefficients: np.ndarray, columns: Sequence[Column]) -> Column:
    return sum(
        column * coefficient
        for coefficient, column in zip(coefficients.tolist(), columns)
    )


def _extrapolate_rounds(rounds: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return the mass accumulated over successive rounds and the residual deltas still to be propagated.

    Applying a round's deltas again subtracts them from the residual and adds those of the next round. The least-squares
    coefficients are used only if they yield a smaller residual than the last round, so convergence never suffers.
    """
    names = [f"wave_{k}" for k in range(len(rounds))]
    round_dfs = (deltas.toDF("node", name) for deltas, name in zip(rounds, names))
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), round_dfs
    )
    wide = written(
        unioned.groupBy("node").agg(
            *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in names)
        )
    )

    *earlier, last = columns = [*map(F.col, names)]
    diffs = [current - successor for current, successor in pairwise(columns)]
    products = np.reshape(
        wide.agg(*(F.sum(a * b) for a in diffs for b in (*diffs, last))).first(),
        (len(diffs), -1),
    )
    coeffs = np.linalg.lstsq(products[:, :-1], products[:, -1], rcond=1e-12)[0]
    new_norm, old_norm = wide.agg(
        F.sum(F.abs(last - _linear_combination(coeffs, diffs))), F.sum(F.abs(last))
    ).first()
    if not new_norm < old_norm:
        coeffs[:] = 0
    mass = _linear_combination(1 + coeffs, earlier)
    residual = last - _linear_combination(coeffs, diffs)
    return wide.select("node", mass.alias("change")), wide.select(
        "node", residual.alias("change")
    )


def _compute_scores(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = written(
        skew_join(edges, totals, ["source"]).select(
            F.col("source").alias("node"), "target", share
        )
    )
    residual = teleport = written(
        transitions.selectExpr(
            "explode(array(node, target)) AS node", "1D AS change"
        ).distinct()
    )
    for _ in range(_STEPS_PER_ROUND - 1):
        residual = _sum_deltas(teleport, _propagate_deltas(transitions, residual))

    def run_round(deltas: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_ROUND):
            deltas = _sum_deltas(_propagate_deltas(transitions, deltas))
        return deltas.filter(F.abs("change") > _NEGLIGIBLE_FRACTION * tolerance)

    increments, residual = [], written(residual)
    while not residual.filter(F.abs("change") > tolerance).isEmpty():
        rounds = [residual]
        while len(rounds) < _ROUNDS_PER_EXTRAPOLATION:
            rounds.append(written(run_round(rounds[-1])))
        increment, residual = _extrapolate_rounds([*rounds, run_round(rounds[-1])])
        increments.append(increment)
    masses = written(_sum_deltas(*increments, residual))
    return masses.select(
        "node",
        F.try_divide("change", F.lit(masses.agg(F.sum("change")).first()[0])).alias(
            "score"
        ),
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s ``score`` from distinct edges (``source``, ``target``, ``weight``). Scores sum to 1.

    Iteration stops when no node's residual exceeds ``tolerance``, which is also roughly the maximum relative error
    of a score. ``edges`` is read twice.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1.")
    return materialize_and_clean_up(
        edges.sparkSession, partial(_compute_scores, edges, damping, tolerance)
    )
