"""Fit a two-way additive model in which each outcome depends on a learner effect plus an item effect.

The cells are grouped by learner once, and each iteration then updates only the effects of items shared
between learners. If there are too many to broadcast, or convergence stalls, the fit falls back to keeping
both sets of effects in DataFrames. Each iteration (sweep) then takes a Newton step for all learners and
then for all items, each as one join and one aggregation over the cells.

Plain block coordinate ascent always converges, but needs hundreds of iterations. Three techniques speed it up:

* Recentering: adding a constant to all learner effects and subtracting it from all item effects changes
  only the penalty. The optimal shift has a closed form: it makes the two sets sum to the same value.
* Anderson acceleration: the next iterate combines recent iterates, weighted to minimise the combined step.
* Group shifts: a cell with very many trials tightly couples its learner and item, so neither can move
  alone. If convergence stalls, each connected component of such cells gets its own shift.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studypulse.operators.graph import connected_components
from studypulse.operators.learner_rows import LearnerRows, Moments, make_learner_solver
from studypulse.operators.skew import find_hot_keys_by_column, salted_join
from studypulse.session import run_concurrently
from studypulse.storage.folders import IterationCheckpointer

_ANDERSON_DEPTH = 8
# Convergence has stalled if the maximum gradient drops less than tenfold over this many iterations.
_MAX_STALLED_SWEEPS = 5
# Ratio between the cell weight thresholds of successive grouping levels.
_WEIGHT_RATIO = 16
# Sign with which a shift is applied to each side.
_SIDE_SIGNS = {"learner": 1, "item": -1}


@dataclass(frozen=True)
class LinkFunction:
    """A GLM link (``total``) with its inverse (``mean``), variance function and maximum safe step size.

    ``moments`` returns the mean and variance for an array of linear predictors (summed effects).
    """

    mean: Callable[[Column], Column]
    total: Callable[[Column], Column]
    variance: Callable[[Column], Column]
    max_step: float
    moments: Moments


LINEAR = LinkFunction(
    lambda eta: eta,
    lambda mean: mean,
    variance=lambda mean: F.lit(1.0),
    max_step=math.inf,
    moments=lambda eta: (eta, 1.0),
)
# The curvature grows by at most a factor of exp(step), so a Newton step up to max_step always improves the objective.
LOGISTIC = LinkFunction(
    lambda eta: 1 / (1 + F.exp(-eta)),
    lambda mean: F.log(mean / (1 - mean)),
    variance=lambda mean: mean * (1 - mean),
    max_step=1.75,
    moments=lambda eta: (mean := 1 / (1 + np.exp(-eta)), mean * (1 - mean)),
)


def fit_two_way(
    cells: DataFrame, link: LinkFunction, penalty: float, tolerance: float = 5e-7
) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return the ``(learner, effect)`` and ``(item, effect)`` DataFrames.

    Each row of ``cells`` has a ``learner``, an ``item``, a number of ``trials`` and their summed ``outcome``.
    The input is read many times and should be materialized. The effects maximise the log-likelihood minus
    an L2 term of ``penalty / 2`` times the sum of their squares.

    The objective's Hessian is diagonally dominant by the penalty, so the error of each effect is bounded
    by the maximum absolute gradient divided by the penalty. Fitting stops once that bound, after allowing
    for floating-point error in the gradient, is within ``tolerance``.
    """
    return _fit_by_learner(cells, link, penalty, tolerance) or _fit_by_joins(
        cells, link, penalty, tolerance
    )


def _fit_by_learner(
    cells: DataFrame, link: LinkFunction, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame] | None:
    """Fit without reshuffling the cells. Return ``None`` if they cannot be stored by learner or convergence stalls."""
    learner_rows = LearnerRows.store(
        cells,
        _initial_item_effect(link),
        make_learner_solver(link.moments, link.max_step, penalty),
    )
    if learner_rows is None:
        return None
    effects = learner_rows.guesses()
    iterates = []
    steps = []
    grad_norms = []
    while len(grad_norms) <= 2 * _ANDERSON_DEPTH or 10 * min(grad_norms) < min(
        grad_norms[: -2 * _ANDERSON_DEPTH]
    ):
        (residual, weight, rounding_error), imbalance, n_effects, max_gradient = (
            learner_rows.measure(effects)
        )
        gradient = residual - penalty * effects
        curvature = weight + penalty
        grad_norms.append((np.abs(gradient) - rounding_error).max(initial=max_gradient))
        if grad_norms[-1] <= tolerance * penalty:
            return learner_rows.effects(effects)
        iterate = effects + np.clip(gradient / curvature, -link.max_step, link.max_step)
        iterate += (imbalance - iterate.sum()) / (n_effects + len(iterate))
        if (np.abs(gradient / curvature) >= link.max_step).any():
            effects, iterates, steps = iterate, [], []
            continue
        iterates = [iterate, *iterates][:_ANDERSON_DEPTH]
        steps = [iterate - effects, *steps][:_ANDERSON_DEPTH]
        weights = _mixing_weights((np.array(steps) * curvature) @ np.array(steps).T)
        effects = iterate + weights @ (np.array(iterates[: len(weights)]) - iterate)
    return None


def _fit_by_joins(
    cells: DataFrame, link: LinkFunction, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    state = _FitState(cells, link, penalty)
    gram = np.zeros((0, 0))
    grad_norms = []
    n_accelerated = 0
    peak_step_norm = 0.0
    for iteration in itertools.count():
        step_norm, grad_norm, inner_products, imbalances = state.sweep()
        near_convergence = grad_norm < 4 * tolerance * penalty or step_norm < 1e-12
        if near_convergence and state.steepest_slope() <= tolerance * penalty:
            return state.effects("learner"), state.effects("item")
        grad_norms.append(grad_norm)
        peak_step_norm = max(peak_step_norm, step_norm)
        if (
            iteration >= _MAX_STALLED_SWEEPS
            and 10 * grad_norm > grad_norms[iteration - _MAX_STALLED_SWEEPS]
            and not state.has_groups
        ):
            state.find_groups()
            gram = np.zeros((0, 0))
        elif step_norm < min(
            link.max_step, 100 * peak_step_norm / (n_accelerated + 1) ** 2
        ):
            # A clipped step cannot be used for extrapolation. Accelerating only while the steps shrink
            # at this rate preserves the convergence guarantee of the plain iteration.
            gram = np.pad(gram[: _ANDERSON_DEPTH - 1, : _ANDERSON_DEPTH - 1], (1, 0))
            n_accelerated = n_accelerated + 1
            gram[0, :] = gram[:, 0] = inner_products[: len(gram)]
        else:
            gram = np.zeros((0, 0))
        weights = _mixing_weights(gram)
        state.mix(weights, float(weights @ imbalances[: len(weights)]))


def _mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the norm of the combined steps, given their Gram matrix."""
    if len(gram) <= 1 or not np.diag(gram).all():
        return np.ones(1)
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-10 * np.eye(len(scale)), scale
    )
    return weights / weights.sum()


def _initial_item_effect(link: LinkFunction) -> Column:
    """Estimate an item's initial effect from its mean outcome, shrunk slightly towards a zero effect."""
    return link.total(
        (F.sum("outcome") + 4 * link.mean(F.lit(0.0))) / (F.sum("trials") + 4)
    )


def _clip(step: Column, limit: float) -> Column:
    return F.greatest(F.least(step, F.lit(limit)), F.lit(-limit))


class _FitState:
    """State of the join-based solver, held in one DataFrame per side.

    Each row has the current ``effect``, its value at the ``start`` of the iteration, its recent ``results``
    and ``steps`` (newest first), and its ``groups``. The first group is global and contains every row.
    """

    def __init__(self, cells: DataFrame, link: LinkFunction, penalty: float):
        self._cells = cells
        self._penalty = penalty
        self._max_step = link.max_step
        self._latest = {side: IterationCheckpointer(side) for side in _SIDE_SIGNS}
        self._shifts: list[IterationCheckpointer] = []
        self.has_groups = False
        initial_effects = {"learner": F.lit(0.0), "item": _initial_item_effect(link)}
        zeros = F.array_repeat(F.lit(0.0), _ANDERSON_DEPTH)
        initial_state = {
            "start": F.col("effect"),
            "results": zeros,
            "steps": zeros,
            "groups": F.expr("array(0L)"),
        }
        self._tables = {
            side: cells.groupBy(side)
            .agg(effect.alias("effect"))
            .withColumns(initial_state)
            for side, effect in initial_effects.items()
        }
        self._hot, _ = run_concurrently(
            cells.sparkSession,
            lambda: find_hot_keys_by_column(cells, *_SIDE_SIGNS),
            self._store,
        )

        mean = link.mean(F.expr("learner_effect + item_effect"))
        trials = F.col("trials")
        self._residual = F.col("outcome") - trials * mean
        self._weight = trials * link.variance(mean)
        self._slopes, self._newton_steps = {}, {}
        rounding_error = (
            2
            * sys.float_info.epsilon
            * F.expr("sum(trials * (1 + abs(learner_effect) + abs(item_effect)))")
        )
        for side in _SIDE_SIGNS:
            gradient = F.sum(self._residual) - penalty * F.any_value(f"{side}_effect")
            self._slopes[side] = (F.abs(gradient) - rounding_error).alias("slope")
            self._newton_steps[side] = _clip(
                gradient / (F.sum(self._weight) + penalty), link.max_step
            ).alias("step")

    def effects(self, side: str) -> DataFrame:
        return self._tables[side].select(side, "effect")

    def sweep(self) -> tuple[float, float, list[float], list[float]]:
        """Run one iteration and return its convergence statistics.

        These are the maximum absolute step, the maximum absolute gradient, the inner product of each
        recent step with the current one, and the learner-item imbalance of each recent iterate.
        """
        for level, checkpointer in enumerate(self._shifts, 1):
            self._shift_groups(level, checkpointer)
        for side in _SIDE_SIGNS:
            self._step(side)
        learners, items = (
            self._tables[side].selectExpr(
                f"{-sign} AS sign", "slope", "results", "steps"
            )
            for side, sign in _SIDE_SIGNS.items()
        )
        (stats,) = (
            learners.union(items)
            .selectExpr(
                "coalesce(max(abs(steps[0])), 0d)",
                "coalesce(max(slope), 0d)",
                f"array({', '.join(f'sum(steps[0] * steps[{lag}])' for lag in range(_ANDERSON_DEPTH))})",
                f"array({', '.join(f'avg(sign * results[{lag}])' for lag in range(_ANDERSON_DEPTH))})",
            )
            .collect()
        )
        return stats

    def steepest_slope(self) -> float:
        """Return the maximum absolute gradient at the current effects."""
        cells = self._with_effects()
        learners, items = (
            cells.groupBy(side).agg(self._slopes[side]).select("slope")
            for side in _SIDE_SIGNS
        )
        return learners.union(items).agg(F.max("slope")).first()[0] or 0.0

    def mix(self, weights: np.ndarray, shift: float) -> None:
        """Start the next iteration from a weighted sum of recent iterates, recentered by ``shift``.

        The coefficients are passed as one array because scalar literals would trigger new code generation
        on every iteration.
        """
        for side, sign in _SIDE_SIGNS.items():
            factors_sql = ", ".join(
                f"{factor:.17e}" for factor in (sign * shift, *weights)
            )
            terms_sql = f"zip_with(array({factors_sql}), array_prepend(results, 1d), (factor, result) -> factor * result)"
            effect = F.expr(
                f"aggregate({terms_sql}, 0d, (total, term) -> total + coalesce(term, 0d))"
            )
            self._tables[side] = self._tables[side].withColumns(
                {"effect": effect, "start": effect}
            )

    def find_groups(self) -> None:
        """For each weight level present, assign groups from the connected components of cells at or above it."""
        level = F.floor(
            F.log(float(_WEIGHT_RATIO), F.col("trials") / self._penalty)
        ).alias("level")
        node_ids = {side: F.xxhash64(F.lit(side), side) for side in _SIDE_SIGNS}
        for (min_level,) in sorted(
            self._cells.select(level).filter("level > 0").distinct().collect()
        ):
            edges = (
                self._cells.filter(level >= min_level)
                .select(node_ids["learner"], node_ids["item"])
                .toDF("node", "peer")
            )
            components = connected_components(edges).selectExpr(
                "explode(array(node, component)) AS node", "component"
            )
            for side, table in self._tables.items():
                joined = table.withColumn("node", node_ids[side]).join(
                    components.distinct(), "node", "left"
                )
                with_groups = joined.withColumn(
                    "groups", F.expr("groups || array(component)")
                )
                self._tables[side] = with_groups.select(table.columns)
            self._shifts.append(IterationCheckpointer("shifts"))
        self._store()
        self.has_groups = True

    def _store(self) -> None:
        self._tables = {
            side: self._latest[side].store(table)
            for side, table in self._tables.items()
        }

    def _with_effects(self, level: int = 0) -> DataFrame:
        cells = self._cells
        for side, table in self._tables.items():
            effects = table.selectExpr(
                side, f"effect AS {side}_effect", f"groups[{level}] AS {side}_group"
            )
            cells = salted_join(
                cells, effects, self._hot[side], list(_SIDE_SIGNS), "left"
            )
        return cells

    def _step(self, side: str) -> None:
        """Take a Newton step for every effect on ``side``, holding the other side fixed."""
        steps = (
            self._with_effects()
            .groupBy(side)
            .agg(self._newton_steps[side], self._slopes[side])
        )
        updated = steps.join(self._tables[side].drop("slope"), side).selectExpr(
            side,
            "effect + step AS effect",
            f"slice(array_prepend(results, effect + step), 1, {_ANDERSON_DEPTH}) AS results",
            f"slice(array_prepend(steps, effect - start + step), 1, {_ANDERSON_DEPTH}) AS steps",
            "groups",
            "slope",
        )
        self._tables[side] = self._latest[side].store(updated)

    def _shift_groups(self, level: int, checkpointer: IterationCheckpointer) -> None:
        """Take a Newton step for each group's shift, which leaves cells within the group unaffected.

        A cell spanning two groups is affected by both shifts, so its weight is doubled and the step limit halved.
        """
        boundary_cells = self._with_effects(level).filter(
            "learner_group IS DISTINCT FROM item_group"
        )
        weight = self._weight * F.expr("if(learner_group <> item_group, 2, 1)")
        endpoints = [
            F.struct(
                F.col(f"{side}_group").alias("group"), sign * self._residual, weight
            )
            for side, sign in _SIDE_SIGNS.items()
        ]
        terms = boundary_cells.select(F.inline(F.array(*endpoints))).toDF(
            "group", "slope", "weight"
        )
        group_id = F.col("groups")[level]
        for side, sign in _SIDE_SIGNS.items():
            penalty_gradient = -sign * self._penalty * F.col("effect")
            terms = terms.union(
                self._tables[side].select(
                    group_id, penalty_gradient, F.lit(self._penalty)
                )
            )
        shift = _clip(F.sum("slope") / F.sum("weight"), self._max_step / 2).alias(
            "shift"
        )
        shifts = checkpointer.store(terms.dropna().groupBy("group").agg(shift))
        for side, table in self._tables.items():
            shifted_effect = F.col("effect") + _SIDE_SIGNS[side] * F.coalesce(
                "shift", F.lit(0.0)
            )
            updated = table.join(shifts, group_id == F.col("group"), "left").withColumn(
                "effect", shifted_effect
            )
            self._tables[side] = updated.select(table.columns)
