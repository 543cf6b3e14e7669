"""Feature engineering for the models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.functions.amounts import ratio
from ratingsnap.functions.literals import literal

HAS_FINANCIALS = "sales > 0 AND assets > 0"

# Log-scaled size and asset turnover; null without valid financials.
FINANCIAL_INPUTS = (
    f"IF({HAS_FINANCIALS}, ln(assets), NULL)",
    f"IF({HAS_FINANCIALS}, ln({ratio('sales', 'assets')}), NULL)",
)

# Clip outliers: amounts in the wrong unit are off by a factor of a thousand and would distort a linear fit.
CLIP_STDDEVS = 2.0

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def standardise_inputs(df: DataFrame, inputs: Sequence[str]) -> list[str]:
    """Return SQL that scales each input to mean 0 and variance 1 over ``df``. Null or constant inputs become 0."""
    moments = df.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in inputs)
    ).first()
    return [
        (
            f"coalesce((({expr}) - {literal(float(mean))}) / {literal(stddev)}, 0)"
            if (stddev or 0) > _MIN_STDDEV
            else "0D"
        )
        for expr, (mean, stddev) in zip(inputs, moments)
    ]


def with_features(df: DataFrame, inputs: Sequence[str], training: str) -> DataFrame:
    """Add a ``features`` vector of scaled and clipped inputs, using statistics from the ``training`` rows only."""
    scaled = standardise_inputs(df.filter(training), inputs)
    clipped = ", ".join(
        f"greatest(-{CLIP_STDDEVS}D, least({CLIP_STDDEVS}D, {expr}))" for expr in scaled
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({clipped})")))
