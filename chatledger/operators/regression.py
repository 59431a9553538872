"""Per-group least-squares curve fitting using only aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.operators.joins import lookup_join


def with_quadratic_fit(
    points: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit ``y = intercept + linear*x + quadratic*x²`` per group, adding the coefficients and ``fitted`` value.

    All four columns are null for groups with fewer than three distinct x values. The fit regresses y on
    the standardised x and its orthogonalised square, which avoids the catastrophic cancellation that
    raw powers of x can cause.
    """
    x_stats = (
        points.groupBy(*keys)
        .agg(
            F.avg(x).alias("_mean"),
            F.stddev_pop(x).alias("_spread"),
            F.skewness(x).alias("_skew"),
            F.count_distinct(x).alias("_distinct"),
        )
        .filter(F.col("_distinct") >= 3)
    )
    mean = F.col("_mean")
    stddev = F.col("_spread")
    skew = F.col("_skew")
    linear_term = (F.col(x) - mean) / stddev
    quad_term = linear_term * linear_term - skew * linear_term - 1
    with_stats = lookup_join(points, x_stats, keys)

    term_cov = F.covar_pop(linear_term, quad_term)
    determinant = F.var_pop(linear_term) * F.var_pop(quad_term) - term_cov * term_cov
    cov_linear_y = F.covar_pop(linear_term, y)
    cov_quad_y = F.covar_pop(quad_term, y)
    beta1 = F.try_divide(
        cov_linear_y * F.var_pop(quad_term) - cov_quad_y * term_cov, determinant
    )
    beta2 = F.try_divide(
        cov_quad_y * F.var_pop(linear_term) - cov_linear_y * term_cov, determinant
    )
    coefficients = with_stats.groupBy(*keys).agg(
        (F.avg(y) - beta1 * F.avg(linear_term) - beta2 * F.avg(quad_term)).alias(
            "_level"
        ),
        beta1.alias("_slope"),
        beta2.alias("_curve"),
    )

    beta0 = F.col("_level")
    beta1 = F.col("_slope")
    beta2 = F.col("_curve")
    quadratic = beta2 / (stddev * stddev)
    slope_at_mean = (beta1 - beta2 * skew) / stddev
    return lookup_join(with_stats, coefficients, keys).select(
        *points.columns,
        (beta0 + beta1 * linear_term + beta2 * quad_term).alias("fitted"),
        (beta0 - beta2 - slope_at_mean * mean + quadratic * mean * mean).alias(
            "intercept"
        ),
        (slope_at_mean - 2 * quadratic * mean).alias("linear"),
        quadratic.alias("quadratic"),
    )
