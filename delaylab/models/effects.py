"""Estimate regularized additive effects of two categorical columns on a numeric outcome.

This is a ridge regression on two one-hot encoded columns. MLlib would hold one coefficient per
value in a single process; here the coefficients are stored in a DataFrame and each iteration uses
joins and aggregations.

Rows are first aggregated into cells, one per observed pair of values. Given the first category's
effects, the optimal effects of the second follow from a single aggregation. Substituting them
leaves a positive definite system in the first category alone. The preconditioned conjugate gradient
method solves it in a few iterations, even where alternating least squares would converge slowly.
"""

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from delaylab.functions.ratios import divide_or_zero
from delaylab.operators.lookup import (
    ENTRY_OVERHEAD_BYTES,
    LookupJoin,
    lookup_bytes,
    plan_lookup_joins,
)
from delaylab.workspace import (
    materialize,
    collect_aggregates,
    scratch_space,
    write_table,
)

_FIRST = "first_id"
_SECOND = "second_id"


def two_way_effects(
    df: DataFrame,
    first: str,
    second: str,
    outcome: Column,
    shrinkage: float = 10.0,
    tolerance: float = 0.008,
    max_steps: int = 200,
) -> DataFrame:
    """Return ``n_rows`` and the ``effect`` on the outcome per ``category`` and ``category_value``.

    Effects are relative to the overall mean. Each equals, within ``tolerance``, the sum of its
    rows' outcomes net of the other category's effects, divided by ``n_rows + shrinkage``.
    The categories and the outcome must not be null.
    """
    pair_totals = df.groupBy(first, second).agg(
        count("*").alias("n"), F.sum(outcome).alias("total")
    )
    with scratch_space(df.sparkSession, "effects") as scratch_dir:
        pairs = write_table(pair_totals, f"{scratch_dir}/pairs")
        category_values = write_table(
            pairs.unpivot(["n", "total"], [first, second], "category", "category_value")
            .groupBy("category", "category_value")
            .agg(F.sum("n").alias("n_rows"), F.sum("total").alias("total"))
            .withColumn("id", monotonically_increasing_id()),
            f"{scratch_dir}/values",
        )
        ids = {first: _FIRST, second: _SECOND}
        cells_df, joins = _encode_cells(
            pairs, category_values, ids, max_steps, f"{scratch_dir}/cells"
        )
        with joins[0].arranged(cells_df) as by_first, joins[1].arranged(
            cells_df
        ) as by_second:
            cells = _Cells(by_first, by_second, *joins, shrinkage)
            first_effects = _solve_conjugate_gradient(
                cells, tolerance, max_steps, scratch_dir
            ).select(_FIRST, "effect")
            second_effects = cells.per_second(
                first_effects, col("total") - col("n") * col("effect")
            )
            effects = category_values.join(
                first_effects.union(second_effects).toDF("id", "effect"), "id"
            )
            return materialize(
                effects["category", "category_value", "n_rows", "effect"], "effects"
            )


def _encode_cells(
    pairs: DataFrame,
    category_values: DataFrame,
    ids: dict[str, str],
    max_steps: int,
    path: str,
) -> tuple[DataFrame, list[LookupJoin]]:
    """Replace potentially long category strings with ids and mean-centre the cell totals.

    Returns the cells and a lookup join for each id column. Every iteration joins a new table on
    each id, and a broadcast first collects that table on the driver, so the broadcast threshold
    applies to the combined size over all iterations.
    """
    conditions = [col("category") == name for name in ids]
    stats = collect_aggregates(
        category_values,
        mean=divide_or_zero(F.sum("total"), F.sum("n_rows")),
        by_text=array(
            *[lookup_bytes(when(c, col("category_value"))) for c in conditions]
        ),
        by_id=array(
            *[count_if(c) * ENTRY_OVERHEAD_BYTES * max_steps for c in conditions]
        ),
    )
    text_bytes = {(name,): size for name, size in zip(ids, stats.by_text, strict=True)}
    for name, condition, join in zip(
        ids, conditions, plan_lookup_joins(pairs, text_bytes), strict=True
    ):
        id_lookup = (
            category_values.filter(condition)
            .select("category_value", "id")
            .toDF(name, ids[name])
        )
        pairs = join(pairs, id_lookup).drop(name)
    centred_df = pairs.withColumn("total", col("total") - col("n") * stats.mean)
    cells_df = write_table(centred_df, path)
    id_bytes = {
        (key,): size for key, size in zip(ids.values(), stats.by_id, strict=True)
    }
    return cells_df, plan_lookup_joins(cells_df, id_bytes)


@dataclass(frozen=True)
class _Cells:
    """The row count ``n`` and centred outcome ``total`` for each pair of category value ids.

    The cells are laid out once per join key, so each iteration shuffles only effects and sums.
    """

    by_first: DataFrame
    by_second: DataFrame
    join_first: LookupJoin
    join_second: LookupJoin
    shrinkage: float

    @property
    def weight(self) -> Column:
        """The denominator of a regularized mean: the row count plus ``shrinkage``."""
        return F.sum("n") + self.shrinkage

    def per_second(self, first_df: DataFrame, value_expr: Column) -> DataFrame:
        """Join ``first_df`` and compute the regularized mean of ``value_expr`` per second id.

        The result is returned in the ``level`` column.
        """
        regularized_mean = (F.sum(value_expr) / self.weight).alias("level")
        return (
            self.join_first(self.by_first, first_df)
            .groupBy(_SECOND)
            .agg(regularized_mean)
        )

    def start(self) -> DataFrame:
        """Return the system's ``diagonal`` and its ``residual`` at zero effects, per first id."""
        second_stats = self.by_second.groupBy(_SECOND).agg(
            self.weight.alias("second_weight"),
            (F.sum("total") / self.weight).alias("level"),
        )
        n = col("n")
        return (
            self.join_second(self.by_second, second_stats)
            .groupBy(_FIRST)
            .agg(
                self.weight.alias("weight"),
                (self.weight - F.sum(n * (n / col("second_weight")))).alias("diagonal"),
                F.sum(col("total") - n * col("level")).alias("residual"),
            )
        )

    def with_response(self, state: DataFrame) -> DataFrame:
        """Add ``response``, the product of the system matrix and the ``correction`` vector.

        This is the decrease in each residual when ``correction`` is added to the effects.
        """
        n, correction = col("n"), col("correction")
        second_means = self.per_second(
            state.select(_FIRST, "correction"), n * correction
        )
        absorbed_df = (
            self.join_second(self.by_second, second_means)
            .groupBy(_FIRST)
            .agg(F.sum(n * col("level")).alias("absorbed"))
        )
        response = col("weight") * correction - col("absorbed")
        # Force a sort-merge join, as Spark might otherwise broadcast one side on every iteration.
        joined_df = state.hint("merge").join(absorbed_df, _FIRST)
        return joined_df.withColumn("response", response).drop("absorbed")


def _solve_conjugate_gradient(
    cells: _Cells, tolerance: float, max_steps: int, scratch_dir: str
) -> DataFrame:
    """Solve for the first category's effects with the Chronopoulos-Gear conjugate gradient method.

    This variant needs only one global aggregation per iteration. Each iteration is written to
    storage to truncate the lineage and tolerate executor loss.
    """
    residual = col("residual")
    correction = col("correction")
    response = col("response")
    direction = col("direction")
    descent = col("descent")

    initial_columns = dict.fromkeys(("effect", "direction", "descent"), lit(0.0))
    state = write_table(
        cells.start().withColumns(initial_columns), f"{scratch_dir}/start"
    )
    previous_gamma, alpha = inf, 1.0
    for step in range(max_steps):
        preconditioned_df = state.withColumn("correction", residual / col("diagonal"))
        state = write_table(
            cells.with_response(preconditioned_df), f"{scratch_dir}/step-{step}"
        )
        max_residual, gamma, delta = collect_aggregates(
            state,
            worst=F.max(F.abs(residual) / col("weight")),
            energy=F.sum(correction * residual),
            curvature=F.sum(correction * response),
        )
        if max_residual is None or max_residual <= tolerance:
            return state
        beta = gamma / previous_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        previous_gamma = gamma
        state = state.withColumns(
            {
                "direction": correction + beta * direction,
                "descent": response + beta * descent,
            }
        ).withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * descent,
            }
        )
    raise ArithmeticError(f"The effects did not settle within {max_steps} steps")
