"""Scorecard fitting: ridge logistic regression on categorical factors, using Newton's method.

With only indicator features, the gradient is a sum per level and the Hessian a sum per pair of levels, so each
iteration is one grouped aggregation in Spark, and only model-sized results are collected to the driver. Newton's
method converges in under ten passes. MLlib's L-BFGS needs several hundred for the same accuracy, because rare
levels and weak regularisation make the problem ill-conditioned.

The Hessian grows quadratically with the number of levels, so only the most frequent ones are optimised jointly. A
factor's remaining levels share one joint weight, and each has its own deviation from it. The deviations stay in Spark,
and their Newton updates alternate with the joint updates. The optimum does not depend on how the levels are split.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.rates import sum_columns
from tillwatch.models.scorecard import LEVEL_SCHEMA, Scorecard
from tillwatch.scaling.joins import skew_join
from tillwatch.scaling.small import create_local_df, union_all
from tillwatch.workspace import materialize, stage_as_parquet

# Initialise each weight to a fraction of its level's marginal effect, because the factors are correlated.
_STARTING_SHARE = 0.6

_MAX_ITERATIONS = 100
_MAX_SWEEPS = 1000
_MAX_STEP = 3.0

# Deviations converge linearly, not quadratically, so their tolerance is tightened by this factor.
_SWEEP_PRECISION = 0.1


@dataclass(frozen=True)
class Ridge:
    """The L2 penalty ``(fixed + per_row * training rows) * sum of squared weights``, added to the total loss."""

    fixed: float = 0.0
    per_row: float = 0.0


class _WeightSlot(NamedTuple):
    """A joint weight for a single ``level``, or shared by a factor's remaining ``levels`` if ``level`` is None."""

    factor: str
    level: int | None
    levels: int
    transactions: int
    frauds: int


def fit_scorecard(
    cells: DataFrame,
    ridges: Mapping[str, Ridge],
    tolerance: float = 0.02,
    joint_levels: int = 2000,
) -> Scorecard:
    """Fit a scorecard to ``cells``: ``transactions`` and ``frauds`` counts with a non-null string column per factor.

    ``ridges`` maps each factor to its L2 penalty. Every observed value gets a weight; ``joint_levels`` affects only
    how the weights are solved for. ``cells`` is read twice, so it should be materialized. Fitting stops at the first
    step that changes no weight by more than ``tolerance``; the remaining error is much smaller. If either class is
    absent, the model predicts the overall fraud rate for every row.
    """
    factors = list(ridges)
    levels = _count_levels(cells, factors)
    slots = _choose_slots(levels, joint_levels)
    num_rows = sum(slot.transactions for slot in slots) // len(factors)
    num_frauds = sum(slot.frauds for slot in slots) // len(factors)
    if num_frauds in (0, num_rows):
        return Scorecard(
            math.inf if num_frauds else -math.inf,
            num_rows,
            create_local_df(cells.sparkSession, [], LEVEL_SCHEMA),
        )

    # The first weight is the intercept, which is not penalised.
    l2_strengths = {
        factor: 2 * (ridge.fixed + ridge.per_row * num_rows)
        for factor, ridge in ridges.items()
    }
    penalty = [0.0]
    initial_weights = [math.log(num_frauds / (num_rows - num_frauds))]
    for slot in slots:
        l2_strength = l2_strengths[slot.factor] * slot.levels
        penalty.append(l2_strength)
        lift = (slot.frauds + l2_strength + 1) / (
            slot.transactions * num_frauds / num_rows + l2_strength + 1
        )
        initial_weights.append(_STARTING_SHARE * math.log(lift))

    level_slots = [
        (slot.level, index)
        for index, slot in enumerate(slots, start=1)
        if slot.level is not None
    ]
    slot_lookup = F.broadcast(
        create_local_df(cells.sparkSession, level_slots, "level bigint, slot int")
    )
    shared_slots = {
        slot.factor: index
        for index, slot in enumerate(slots, start=1)
        if slot.level is None
    }
    cells = _encode(cells, factors, slot_lookup, shared_slots)
    weights = np.array(initial_weights)
    deviations = {}
    for _ in range(_MAX_SWEEPS):
        weights = _minimise(cells, factors, weights, np.array(penalty), tolerance)
        max_change = 0.0
        for factor, slot in shared_slots.items():
            updated_df = _step_deviations(
                cells, factors, weights, factor, weights[slot], l2_strengths[factor]
            )
            mean, change = updated_df.agg(F.avg("deviation"), F.max("moved")).first()
            # Centre the deviations at zero so the penalty on the shared weight is independent of them.
            weights[slot], max_change = weights[slot] + mean, max(max_change, change)
            deviations[factor] = updated_df.select(
                "level", (F.col("deviation") - mean).alias("deviation")
            )
            cells = _with_deviations(
                cells, factor, deviations[factor], slots[slot - 1].levels
            )
        if max_change <= tolerance * _SWEEP_PRECISION:
            return Scorecard(
                float(weights[0]),
                num_rows,
                _attach_level_weights(
                    levels, slot_lookup, shared_slots, weights, deviations
                ),
            )
    raise RuntimeError(f"The scorecard did not converge in {_MAX_SWEEPS} sweeps")


def _hash_level(factor: Column, value: Column) -> Column:
    return F.xxhash64(factor, value)


def _count_levels(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{factor}', `{factor}`" for factor in factors)
    long_df = cells.selectExpr(
        "transactions",
        "frauds",
        f"stack({len(factors)}, {stack_args}) AS (factor, factor_value)",
    )
    counts = long_df.groupBy("factor", "factor_value").agg(
        *sum_columns("transactions", "frauds")
    )
    return materialize(
        counts.withColumn("level", _hash_level(F.col("factor"), F.col("factor_value")))
    )


def _choose_slots(levels: DataFrame, joint_levels: int) -> list[_WeightSlot]:
    """Allocate a slot to each of the most frequent levels, plus a shared slot per factor for any remaining levels."""
    candidates = levels.select(
        "factor", "level", F.lit(1).alias("levels"), "transactions", "frauds"
    )
    top_levels = candidates.orderBy(F.desc("transactions"), "level").limit(joint_levels)
    slots = top_levels.collect()
    if len(slots) == joint_levels:
        rare_levels = candidates.join(
            F.broadcast(top_levels), "level", "left_anti"
        ).withColumn("level", F.lit(None))
        slots += sorted(
            rare_levels.groupBy("factor", "level")
            .agg(*sum_columns("levels", "transactions", "frauds"))
            .collect()
        )
    return [_WeightSlot(*row) for row in slots]


def _encode(
    cells: DataFrame,
    factors: Sequence[str],
    slot_lookup: DataFrame,
    shared_slots: Mapping[str, int],
) -> DataFrame:
    """Encode factor values as slot indices. Values in a shared slot also keep their level hash and a deviation."""
    for factor in factors:
        cells = cells.withColumn(
            "level", _hash_level(F.lit(factor), F.col(factor))
        ).join(slot_lookup, "level", "left")
        slot = F.coalesce("slot", F.lit(shared_slots.get(factor)))
        cells = cells.withColumns(
            {factor: slot, f"{factor}_level": F.when(F.isnull("slot"), F.col("level"))}
        )
        cells = cells.drop("level", "slot")
    counts = cells.groupBy(
        *factors, *(f"{factor}_level" for factor in shared_slots)
    ).agg(*sum_columns("transactions", "frauds"))
    return materialize(
        counts.withColumns(
            {f"{factor}_deviation": F.lit(0.0) for factor in shared_slots}
        )
    )


def _with_derivatives(
    cells: DataFrame, factors: Sequence[str], weights: np.ndarray
) -> DataFrame:
    """Add each cell's ``loss`` and its first (``slope``) and second (``curvature``) derivatives in the log-odds."""
    terms = ["weights[0]", *(f"weights[`{factor}`]" for factor in factors)]
    terms += [f"`{name}`" for name in cells.columns if name.endswith("_deviation")]
    return cells.withColumn(
        "weights", collection_literal(weights.tolist(), "array<double>")
    ).selectExpr(
        "* EXCEPT (weights)",
        f"{' + '.join(terms)} AS margin",
        "1 / (1 + exp(-margin)) AS chance",
        "transactions * log1p(exp(margin)) - frauds * margin AS loss",
        "transactions * chance - frauds AS slope",
        "transactions * chance * (1 - chance) AS curvature",
    )


def _step_deviations(
    cells: DataFrame,
    factors: Sequence[str],
    weights: np.ndarray,
    factor: str,
    shared_weight: float,
    l2_strength: float,
) -> DataFrame:
    """Apply a Newton step to each of a factor's deviations. Each cell has at most one, so updates are independent."""
    rare_cells = _with_derivatives(cells, factors, weights).filter(
        F.isnotnull(f"{factor}_level")
    )
    by_level = rare_cells.groupBy(
        F.col(f"{factor}_level").alias("level"),
        F.col(f"{factor}_deviation").alias("deviation"),
    )
    step = (
        F.sum("slope") + l2_strength * (F.col("deviation") + float(shared_weight))
    ) / (F.sum("curvature") + l2_strength)
    # Damping with log1p ensures a step on the logistic loss never overshoots.
    step_size = F.log1p(F.abs(step))
    updated_df = by_level.agg(
        (F.col("deviation") - F.signum(step) * step_size).alias("stepped"),
        step_size.alias("moved"),
    )
    return stage_as_parquet(
        updated_df.selectExpr("level", "stepped AS deviation", "moved"), "deviations"
    )


def _with_deviations(
    cells: DataFrame, factor: str, deviations: DataFrame, num_levels: int
) -> DataFrame:
    level_col = f"{factor}_level"
    deviation_col = f"{factor}_deviation"
    joined = skew_join(
        cells.drop(deviation_col),
        deviations.toDF(level_col, deviation_col),
        [level_col],
        max_rows=num_levels,
    )
    return materialize(joined.fillna({deviation_col: 0.0}))


def _attach_level_weights(
    levels: DataFrame,
    slot_lookup: DataFrame,
    shared_slots: Mapping[str, int],
    weights: np.ndarray,
    deviations: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each level with its fitted weight, including any deviation."""
    slot = F.coalesce(
        "slot",
        F.try_element_at(
            collection_literal(dict(shared_slots), "map<string, int>"), "factor"
        ),
    )
    levels = levels.join(slot_lookup, "level", "left").withColumn(
        "weight", collection_literal(weights.tolist(), "array<double>")[slot]
    )
    if deviations:
        levels = levels.join(union_all(deviations.values()), "level", "left")
        levels = levels.withColumn("weight", F.expr("weight + coalesce(deviation, 0)"))
    return materialize(
        levels.select("factor", "factor_value", "transactions", "weight")
    )


class _PairSums(NamedTuple):
    """Loss and derivative sums for each pair of co-occurring slots. Diagonal pairs hold the per-slot totals."""

    first: np.ndarray
    second: np.ndarray
    loss: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray

    def per_slot(self, values: np.ndarray, num_slots: int) -> np.ndarray:
        is_diagonal = self.first == self.second
        return np.bincount(self.first[is_diagonal], values[is_diagonal], num_slots)


def _minimise(
    cells: DataFrame,
    factors: Sequence[str],
    weights: np.ndarray,
    penalty: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run Newton's method with backtracking, halving the step whenever the objective increases."""
    best_objective = math.inf
    step = np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        pairs = _compute_pair_sums(cells, factors, weights)
        objective = (
            pairs.per_slot(pairs.loss, len(weights))[0] + penalty @ weights**2 / 2
        )
        if objective > best_objective * (1 + 1e-12):
            step /= 2
            weights = weights + step
            continue
        best_objective = objective
        step = _newton_step(
            pairs,
            penalty,
            gradient=pairs.per_slot(pairs.slope, len(weights)) + penalty * weights,
        )
        max_change = np.abs(step).max()
        step /= max(1.0, max_change / _MAX_STEP)
        weights = weights - step
        if max_change <= tolerance:
            return weights
    raise RuntimeError(
        f"The scorecard did not converge in {_MAX_ITERATIONS} iterations"
    )


def _compute_pair_sums(
    cells: DataFrame, factors: Sequence[str], weights: np.ndarray
) -> _PairSums:
    """Aggregate the loss and its first two derivatives at ``weights`` by slot pair in a single pass."""
    slots = ["0", *(f"`{factor}`" for factor in factors)]
    pair_exprs = ", ".join(
        f"{a} * {len(weights)}L + {b}"
        for a, b in combinations_with_replacement(slots, 2)
    )
    table = (
        _with_derivatives(cells, factors, weights)
        .selectExpr(
            f"explode(array({pair_exprs})) AS pair", "loss", "slope", "curvature"
        )
        .groupBy("pair")
        .agg(*sum_columns("loss", "slope", "curvature"))
        .toArrow()
    )
    pair_keys, *totals = (column.to_numpy() for column in table.columns)
    return _PairSums(*np.divmod(pair_keys, len(weights)), *totals)


def _newton_step(
    pairs: _PairSums, penalty: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve ``Hessian @ step = gradient`` by conjugate gradients with a diagonal (Jacobi) preconditioner."""
    size = len(gradient)
    is_off_diagonal = pairs.first != pairs.second
    diagonal = pairs.per_slot(pairs.curvature, size) + penalty
    rows = np.concatenate([pairs.first[is_off_diagonal], pairs.second[is_off_diagonal]])
    columns = np.concatenate(
        [pairs.second[is_off_diagonal], pairs.first[is_off_diagonal]]
    )
    entries = np.tile(pairs.curvature[is_off_diagonal], 2)

    step, residual = np.zeros(size), gradient.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * size):
        if error <= initial_error * 1e-20:
            break
        hessian_product = diagonal * direction + np.bincount(
            rows, entries * direction[columns], size
        )
        step_size = error / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return step
