"""An order-independent mean of doubles, kept as additive state.

A plain ``avg`` over doubles depends on the order in which partial sums meet,
which differs between runs on a cluster; a mean lying on a band edge could
then land in either band.  Here finite values are summed exactly as
decimals and divided as such before the mean becomes a double, so it is the
same whatever the partitioning.  The state is a
handful of sums and counts, so it also merges across partial aggregates,
batches and streaming micro-batches.

Semantics: NULL values are skipped; any NaN makes the mean NaN; +inf and -inf
together give NaN, either alone gives itself; no non-NULL value gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,18)"

STATE_COLUMNS = ("n_values", "n_nan", "n_pos_inf", "n_neg_inf", "n_exact", "exact_sum", "float_sum")


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def mean_state(value) -> list[Column]:
    """Aggregate expressions that build the state of the mean of ``value``."""
    v = F.col(value) if isinstance(value, str) else value
    finite = _finite(v)
    exact = F.when(finite, v.try_cast(EXACT_TYPE))
    return [
        F.count(v).alias("n_values"),
        F.count(F.when(F.isnan(v), 1)).alias("n_nan"),
        F.count(F.when(v == F.lit(float("inf")), 1)).alias("n_pos_inf"),
        F.count(F.when(v == F.lit(float("-inf")), 1)).alias("n_neg_inf"),
        F.count(exact).alias("n_exact"),
        F.sum(exact).alias("exact_sum"),
        F.sum(F.when(finite, v)).alias("float_sum"),
    ]


def merge_mean_state(prefix: str = "") -> list[Column]:
    """Aggregate expressions that merge state rows (sums of every part)."""
    return [F.sum(F.col(prefix + c)).alias(c) for c in STATE_COLUMNS]


def mean_from_state(prefix: str = "") -> Column:
    """The mean described by state columns."""
    c = {name: F.col(prefix + name) for name in STATE_COLUMNS}
    finite_n = c["n_values"] - c["n_nan"] - c["n_pos_inf"] - c["n_neg_inf"]
    exact_mean = (c["exact_sum"] / c["n_values"]).cast("double")
    float_mean = c["float_sum"] / c["n_values"].cast("double")
    return (
        F.when(c["n_values"] == 0, F.lit(None).cast("double"))
        .when(c["n_nan"] > 0, F.lit(float("nan")))
        .when((c["n_pos_inf"] > 0) & (c["n_neg_inf"] > 0), F.lit(float("nan")))
        .when(c["n_pos_inf"] > 0, F.lit(float("inf")))
        .when(c["n_neg_inf"] > 0, F.lit(float("-inf")))
        .when(c["n_exact"] == finite_n, exact_mean)
        .otherwise(float_mean)
    )


def exact_mean(value) -> Column:
    """Shorthand for one aggregation: state and mean in a single expression.

    Usable inside ``agg``; it expands into the state aggregates.
    """
    v = F.col(value) if isinstance(value, str) else value
    finite = _finite(v)
    exact = F.when(finite, v.try_cast(EXACT_TYPE))
    n_values = F.count(v)
    finite_n = F.count(F.when(finite, 1))
    return (
        F.when(n_values == 0, F.lit(None).cast("double"))
        .when(F.count(F.when(F.isnan(v), 1)) > 0, F.lit(float("nan")))
        .when(
            (F.count(F.when(v == F.lit(float("inf")), 1)) > 0)
            & (F.count(F.when(v == F.lit(float("-inf")), 1)) > 0),
            F.lit(float("nan")),
        )
        .when(F.count(F.when(v == F.lit(float("inf")), 1)) > 0, F.lit(float("inf")))
        .when(F.count(F.when(v == F.lit(float("-inf")), 1)) > 0, F.lit(float("-inf")))
        .when(F.count(exact) == finite_n, (F.sum(exact) / n_values).cast("double"))
        .otherwise(F.sum(F.when(finite, v)) / n_values.cast("double"))
    )
