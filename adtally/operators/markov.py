"""Absorbing Markov chains, solved over a sparse edge list with one vector per state."""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

# Pickle this module by value so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATES_PER_TASK = 64
_STEPS_PER_CYCLE = 12
_TOLERANCE = 1e-13


def compute_visit_probabilities(
    transitions: DataFrame, start: str, goal: str, num_states: int
) -> DataFrame:
    """Compute, for each `state`, the `share` of walks from `start` to `goal` that visit it.

    `transitions` holds the edges (`origin`, `target`, `weight`) between roughly `num_states`
    states, and every walk must terminate. Given the fundamental matrix N of expected visits, the
    probability of reaching the goal via s is N[start, s] / N[s, s] * N[s, goal]. States are
    partitioned across tasks. Each task receives all edges and computes its columns of N one at a
    time, so N is never materialized.
    """
    num_tasks = max(math.ceil(num_states / _STATES_PER_TASK), 1)

    def solve(edges: pa.Table) -> pa.Table:
        return _solve_visit_probabilities(
            edges, start, goal, slice(edges["task"][0].as_py(), None, num_tasks)
        )

    replicated = transitions.withColumn(
        "task", explode(sequence(lit(0), lit(num_tasks - 1)))
    )
    grouped = replicated.repartition(num_tasks, "task").groupBy("task")
    return grouped.applyInArrow(solve, "state string, share double")


def _solve_visit_probabilities(
    edges: pa.Table, start: str, goal: str, state_slice: slice
) -> pa.Table:
    endpoints = edges["origin"], edges["target"]
    other_states = {
        name for endpoint in endpoints for name in pc.unique(endpoint).to_pylist()
    } - {start, goal}
    names = [start, goal, *sorted(other_states)]
    origin, target = (
        pc.index_in(endpoint, pa.array(names)).to_numpy() for endpoint in endpoints
    )
    weight = edges["weight"].to_numpy()

    def compute_expected_visits(state: int) -> np.ndarray:
        def step(visits: np.ndarray) -> np.ndarray:
            next_visits = np.bincount(origin, weight * visits[target], len(names))
            next_visits[state] += 1
            return next_visits

        return _solve_fixed_point(step, np.zeros(len(names)))

    goal_visits = compute_expected_visits(1)
    shares = []
    for state in range(len(names))[state_slice]:
        visits = compute_expected_visits(state)
        shares.append(
            visits[0] / visits[state] * goal_visits[state] / (goal_visits[0] or 1)
        )
    return pa.table(
        {
            "state": pa.array(names[state_slice], pa.string()),
            "share": np.array(shares, float),
        }
    )


def _solve_fixed_point(
    step: Callable[[np.ndarray], np.ndarray], estimate: np.ndarray
) -> np.ndarray:
    """Iterate a linear `step` until it converges to a fixed point.

    Plain iteration converges slowly for long walks, so each cycle ends with reduced rank
    extrapolation, which finds the combination of iterates with the smallest residual. The
    extrapolated point is used only if it improves on the last iterate.
    """

    def residual(point: np.ndarray) -> float:
        return np.abs(step(point) - point).max()

    while residual(estimate) > _TOLERANCE * estimate.max():
        iterates = [estimate]
        for _ in range(_STEPS_PER_CYCLE):
            iterates.append(step(iterates[-1]))
        deltas = np.diff(iterates, axis=0)
        coefficients = np.linalg.lstsq(np.diff(deltas, axis=0).T, -deltas[-1])[0]
        estimate = min(
            iterates[-1], iterates[-1] + coefficients @ deltas[1:], key=residual
        )
    return estimate
