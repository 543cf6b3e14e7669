"""Impute missing annual sales from assets and prior-year sales."""

from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal
from ratingsnap.workspace import materialize

# Thresholds below which a feature is treated as constant, or two features as collinear.
_MIN_VARIANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_missing_sales(financials: DataFrame) -> DataFrame:
    """Regress ``ln(sales)`` on ``ln(assets)`` and ``ln(prior_sales)`` by least squares and impute missing sales.

    The estimates are null if the training rows do not determine a unique solution.
    """
    columns = ("entity_id", "fiscal_year", "assets", "prior_sales")
    valid = materialize(
        financials.filter("assets > 0 AND prior_sales > 0").selectExpr(
            *columns, "sales"
        )
    )
    prediction_sql = _fit_least_squares(
        valid.filter("sales > 0"), "ln(assets)", "ln(prior_sales)", "ln(sales)"
    )
    return valid.filter("sales IS NULL").selectExpr(
        *columns, f"exp({prediction_sql}) AS estimated_sales"
    )


def _fit_least_squares(df: DataFrame, x: str, y: str, target: str) -> str:
    """Fit ``target`` on ``x`` and ``y`` from a single aggregation of moments, and return SQL for the prediction."""
    moments = df.selectExpr(
        f"array(avg({x}), avg({y}), avg({target})) AS means",
        f"var_pop({x}) AS xx",
        f"var_pop({y}) AS yy",
        f"covar_pop({x}, {y}) AS xy",
        f"covar_pop({x}, {target}) AS xt",
        f"covar_pop({y}, {target}) AS yt",
    ).selectExpr("*", "xx * yy - xy * xy AS determinant")
    is_full_rank = f"least(xx, yy) > {literal(_MIN_VARIANCE)} AND determinant > {literal(_COLLINEARITY_TOLERANCE)} * xx * yy"
    slopes = ("(yy * xt - xy * yt) / determinant", "(xx * yt - xy * xt) / determinant")
    solution = moments.filter(is_full_rank).selectExpr("means", *slopes).first()
    if solution is None:
        return "CAST(NULL AS DOUBLE)"
    x_mean, y_mean, target_mean, x_slope, y_slope = map(
        literal, [*solution[0], *solution[1:]]
    )
    return (
        f"{target_mean} + {x_slope} * ({x} - {x_mean}) + {y_slope} * ({y} - {y_mean})"
    )
