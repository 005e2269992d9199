"""Materialize the cells of a two-way model as one row per learner, so iterations need not shuffle them.

Given the shared item effects, learners are independent of each other. Each task solves exactly for its
learners and their private items (those no other learner took), and emits only sums per shared item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studypulse.operators.bounded import is_broadcastable, collect_aggregates
from studypulse.storage.folders import materialize

Moments = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | float]]

_CELL_FIELDS = ("number", "trials", "outcome")
_ITEM_SUMS = ("residual", "weight", "rounding")


@dataclass(frozen=True)
class LearnerRows:
    """Each learner's cells as arrays (``rows``), with a zero-based index of items in multiple cells (``shared``).

    Cells of private items use a sentinel index, one past the last shared item.
    """

    rows: DataFrame
    shared: DataFrame
    solve: Callable

    @classmethod
    def store(
        cls, cells: DataFrame, guess: Column, solve: Callable
    ) -> LearnerRows | None:
        """Materialize cells by learner. Return ``None`` if the shared items or a learner's cells won't fit a task."""
        items = (
            cells.groupBy("item")
            .agg(F.count("*").alias("n_cells"), guess.alias("guess"))
            .filter("n_cells > 1")
        )
        n_shared = items.count()
        max_cells = (
            collect_aggregates(
                cells.groupBy("learner").count(), longest=F.max("count")
            )["longest"]
            or 0
        )
        if not is_broadcastable(max(n_shared, max_cells)):
            return None
        shared = materialize(
            items.withColumn("number", F.row_number().over(Window.orderBy("item")) - 1),
            "items",
        )
        cell = F.struct(
            F.coalesce("number", F.lit(n_shared)).alias("number"),
            "trials",
            "outcome",
            F.when(F.isnull("number"), F.col("item")).alias("own"),
        )
        learner_rows = (
            cells.join(F.broadcast(shared.select("item", "number")), "item", "left")
            .select("learner", cell.alias("cell"))
            .repartition("learner")
            .groupBy("learner")
            .agg(F.collect_list("cell").alias("cells"))
            .select(
                "learner",
                *[f"cells.{name}" for name in _CELL_FIELDS],
                F.array_compact("cells.own").alias("own"),
            )
        )
        return cls(materialize(learner_rows, "learners"), shared, solve)

    def guesses(self) -> np.ndarray:
        """Return the initial shared item effects in index order."""
        return (
            self.shared.select("number", "guess")
            .toArrow()
            .sort_by("number")["guess"]
            .to_numpy()
        )

    def measure(
        self, effects: np.ndarray
    ) -> tuple[list[np.ndarray], float, float, float]:
        """Solve for all learners given the shared item ``effects``.

        Return the residual, weight and rounding error sums per shared item, then the imbalance (learner
        sum minus private item sum), count and maximum gradient magnitude of the solved effects.
        """
        solve, n_shared = self.solve, len(effects)
        effects_bc = self.rows.sparkSession.sparkContext.broadcast(effects)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((6, n_shared + 1))
            for batch in batches:
                abilities, private_effects, _, max_grad, item_idx, terms = solve(
                    batch, effects_bc.value
                )
                sums[:3] += [
                    np.bincount(item_idx, term, n_shared + 1) for term in terms
                ]
                sums[3:5, -1] += abilities.sum() - private_effects.sum(), len(
                    abilities
                ) + len(private_effects)
                sums[5, -1] = np.maximum(sums[5, -1], max_grad)
            nonzero = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [nonzero, *[row[nonzero] for row in sums]],
                ["number", *sum_columns, "steepest"],
            )

        sum_columns = (*_ITEM_SUMS, "imbalance", "n_effects")
        schema = ", ".join(
            ["number long", *[f"{name} double" for name in (*sum_columns, "steepest")]]
        )
        by_item = (
            self.rows.select(*_CELL_FIELDS)
            .mapInArrow(aggregate_partition, schema)
            .groupBy("number")
        )
        totals = (
            by_item.agg(*map(F.sum, sum_columns), F.max("steepest"))
            .toArrow()
            .sort_by("number")
        )
        effects_bc.unpersist()
        *item_sums, imbalance, n_effects, max_grad = (
            column.to_numpy() for column in totals.columns[1:]
        )
        return (
            [sums[:n_shared] for sums in item_sums],
            imbalance.sum(),
            n_effects.sum(),
            max_grad.max(initial=0.0),
        )

    def effects(self, effects: np.ndarray) -> tuple[DataFrame, DataFrame]:
        """Return the ``(learner, effect)`` and ``(item, effect)`` DataFrames for the given shared item effects."""
        solve, spark = self.solve, self.rows.sparkSession
        effects_bc = spark.sparkContext.broadcast(effects)
        template = self.rows.selectExpr(
            "learner",
            "own",
            "double(NULL) AS effect",
            "array(double(NULL)) AS own_effects",
        )
        column_names = template.columns

        def solve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                abilities, private_effects, owners, *_ = solve(batch, effects_bc.value)
                offsets = np.searchsorted(owners, np.arange(len(abilities) + 1)).astype(
                    "int32"
                )
                arrays = [
                    batch["learner"],
                    batch["own"],
                    abilities,
                    pa.ListArray.from_arrays(offsets, private_effects),
                ]
                yield pa.record_batch(arrays, column_names)

        solved = materialize(
            self.rows.mapInArrow(solve_partition, template.schema), "effects"
        )
        private_items = solved.select(
            F.inline(F.arrays_zip("own", "own_effects"))
        ).toDF("item", "effect")
        effects_by_index = spark.createDataFrame(
            pa.table({"number": np.arange(len(effects)), "effect": effects})
        )
        shared_items = self.shared.join(effects_by_index, "number").select(
            "item", "effect"
        )
        return solved.select("learner", "effect"), shared_items.union(private_items)


def make_learner_solver(moments: Moments, max_step: float, penalty: float) -> Callable:
    """Build a Newton solver for a batch of learner rows. It is a closure, so executors do not need this package.

    The solver returns the learner effects (abilities), the private item effects and their row indices, the
    maximum remaining gradient magnitude, and each cell's item index and ``(residual, weight, rounding error)``.
    """

    def solve(batch: pa.RecordBatch, shared_effects: np.ndarray) -> tuple:
        row_idx = batch["number"].value_parent_indices().to_numpy()
        item_idx, trials, outcome = (
            batch[name].flatten().to_numpy() for name in _CELL_FIELDS
        )
        private = np.flatnonzero(item_idx == len(shared_effects))
        owners = row_idx[private]
        abilities = np.zeros(len(batch))
        item_effects = np.append(shared_effects, 0.0)[item_idx]
        max_delta = np.inf
        for steps_left in range(100, -1, -1):
            mean, variance = moments(abilities[row_idx] + item_effects)
            residual = outcome - trials * mean
            weight = trials * variance
            grad = np.bincount(row_idx, residual) - penalty * abilities
            private_grad = residual[private] - penalty * item_effects[private]
            # Convergence is quadratic, so only rounding error remains after a step this small.
            if max_delta < 1e-8 or not steps_left:
                break
            # A private item absorbs part of its learner's step, reducing the cell's effective weight.
            coupling = weight[private] / (weight[private] + penalty)
            uncoupled_step = private_grad / (weight[private] + penalty)
            weight[private] = penalty * coupling
            step = (
                grad - np.bincount(owners, coupling * private_grad, len(abilities))
            ) / (np.bincount(row_idx, weight) + penalty)
            private_step = uncoupled_step - coupling * step[owners]
            step_size = np.abs(step)
            np.maximum.at(step_size, owners, np.abs(step[owners] + private_step))
            damping = np.maximum(step_size / max_step, 1)
            max_delta = step_size.max(initial=0.0)
            abilities += step / damping
            item_effects[private] += private_step / damping[owners]
        roundoff = (
            2
            * np.finfo(float).eps
            * trials
            * (1 + np.abs(abilities)[row_idx] + np.abs(item_effects))
        )
        grads = np.append(
            np.abs(grad) - np.bincount(row_idx, roundoff),
            np.abs(private_grad) - roundoff[private],
        )
        return (
            abilities,
            item_effects[private],
            owners,
            grads.max(initial=0.0),
            item_idx,
            (residual, weight, roundoff),
        )

    return solve
