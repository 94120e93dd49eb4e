"""Correlation and least-squares statistics as grouped Spark aggregates.

All statistics come from the centred sums Sxx, Syy and Sxy (``regr_*`` aggregates, which
merge partial results across tasks), so any number of groups is computed in one pass and
no group is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regression_sums(x: str, y: str, prefix: str = "") -> list[Column]:
    """Aggregates over pairs where both ``x`` and ``y`` are non-NULL."""
    return [
        F.regr_count(F.col(y), F.col(x)).alias(f"{prefix}n"),
        F.regr_sxx(F.col(y), F.col(x)).alias(f"{prefix}sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias(f"{prefix}syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias(f"{prefix}sxy"),
        F.regr_avgx(F.col(y), F.col(x)).alias(f"{prefix}avgx"),
        F.regr_avgy(F.col(y), F.col(x)).alias(f"{prefix}avgy"),
    ]


def pearson_r(prefix: str = "") -> Column:
    """r = Sxy / sqrt(Sxx Syy), clamped to [-1, 1]; NULL when either variance is zero."""
    sxx, syy, sxy = (F.col(f"{prefix}{c}") for c in ("sxx", "syy", "sxy"))
    r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def slope(prefix: str = "") -> Column:
    sxx, sxy = F.col(f"{prefix}sxx"), F.col(f"{prefix}sxy")
    return F.when(sxx > 0, sxy / sxx)


def intercept(prefix: str = "") -> Column:
    return F.col(f"{prefix}avgy") - slope(prefix) * F.col(f"{prefix}avgx")


def slope_stderr(r: Column, prefix: str = "") -> Column:
    """Standard error of the slope: sqrt((1 - r^2) Syy / Sxx / (n - 2)); NULL when n < 3."""
    n, sxx, syy = (F.col(f"{prefix}{c}") for c in ("n", "sxx", "syy"))
    one_minus = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    return F.when((n >= 3) & r.isNotNull(), F.sqrt(one_minus * syy / sxx / (n - 2)))


def correlation_p_value(r: Column, prefix: str = "") -> Column:
    """Two-sided p-value of r under no correlation: I(1 - r^2; (n - 2) / 2, 1 / 2).

    The regularised incomplete beta comes from the Commons Math library that Spark ships,
    called through ``reflect``.  Its arguments must not be NULL, hence the guard.
    """
    n = F.col(f"{prefix}n")
    x = F.greatest(F.lit(0.0), F.lit(1.0) - r * r).cast("double")
    a = ((n - 2) / F.lit(2.0)).cast("double")
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.coalesce(x, F.lit(0.0)),
        F.coalesce(a, F.lit(1.0)),
        F.lit(0.5),
    ).cast("double")
    return F.when((n >= 3) & r.isNotNull(), beta)


def fit_equation(slope_col: Column, intercept_col: Column) -> Column:
    """'y = <slope to 8 decimals>x + <intercept to 2 decimals>', NULL with the slope."""
    return F.when(
        slope_col.isNotNull(),
        F.format_string("y = %.8fx + %.2f", slope_col, intercept_col),
    )
