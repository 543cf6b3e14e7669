"""Annual financials per entity, based on the latest restatement, and outlier detection."""

from pyspark.sql import DataFrame

from ratingsnap.functions.amounts import ratio
from ratingsnap.operators.joins import all_not_null, skew_join
from ratingsnap.operators.quantiles import exact_median
from ratingsnap.operators.reduce import greatest_per_key
from ratingsnap.workspace import materialize

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
Z_SCORE_FACTOR = 0.6745
OUTLIER_SCORE = 3.5

_YEAR_ORDER = (
    "statement_date_key",
    "loaded_at",
    "version_id",
    "statement_key",
    "sales",
    "assets",
)


def yearly_figures(statements: DataFrame) -> DataFrame:
    """Return one row per entity and fiscal year, with prior-year sales, sales growth and asset turnover.

    Versions are deduplicated first, so each entity's window partition has one row per year.
    """
    key_columns = ["entity_id", "fiscal_year"]
    latest_statements = greatest_per_key(
        statements.filter(all_not_null(*key_columns)), key_columns, _YEAR_ORDER
    )
    lag_sql = "lag(struct(fiscal_year, sales)) OVER (PARTITION BY entity_id ORDER BY fiscal_year) AS earlier"
    with_prior_sales = latest_statements.selectExpr(
        *key_columns, "statement_key", "sales", "assets", lag_sql
    ).selectExpr(
        "* EXCEPT (earlier)",
        "IF(earlier.fiscal_year + 1L = fiscal_year, earlier.sales, NULL) AS prior_sales",
    )
    return with_prior_sales.selectExpr(
        "*",
        f"{ratio('sales - prior_sales', 'prior_sales')} AS sales_growth",
        f"{ratio('sales', 'assets')} AS turnover",
    )


def outliers(annual_financials: DataFrame) -> DataFrame:
    """Detect outliers in log asset turnover within each fiscal year, using the median absolute deviation (MAD)."""
    observations = materialize(
        annual_financials.filter("sales > 0 AND assets > 0").selectExpr(
            "entity_id",
            "fiscal_year",
            "sales",
            "assets",
            "ln(turnover) AS log_turnover",
        )
    )
    medians = materialize(
        exact_median(observations, ["fiscal_year"], "log_turnover", "median")
    )
    deviations = skew_join(observations, medians, ["fiscal_year"]).selectExpr(
        "*", "log_turnover - median AS deviation"
    )
    mad_by_year = exact_median(deviations, ["fiscal_year"], "abs(deviation)", "spread")
    scored = skew_join(deviations, mad_by_year, ["fiscal_year"]).selectExpr(
        "entity_id",
        "fiscal_year",
        "sales",
        "assets",
        f"try_divide({Z_SCORE_FACTOR}D * deviation, spread) AS score",
    )
    return scored.filter(f"abs(score) > {OUTLIER_SCORE}")
