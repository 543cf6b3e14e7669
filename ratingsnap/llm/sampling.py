"""Bounded training samples that depend only on row content, not on row order, ids or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratingsnap.operators.key_filter import possibly_matching
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import materialize_as_table


def sample_distinct_rows(
    df: DataFrame, sample_size: int, strata: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows per stratum, adding each row's sampling hash as ``draw``.

    Rows are hashed into ``sample_size`` buckets, and each bucket keeps the row with the smallest hash. Every distinct
    row is equally likely to be selected, regardless of duplicates, and a large stratum is spread across its buckets.
    Only hashes and the selected rows are shuffled.
    """
    if sample_size < 1:
        raise ValueError("a sample needs room for at least one row")
    hashed = df.selectExpr("*", f"xxhash64(*, {seed:d}L) AS draw")
    bucket_minima = aggregate(
        hashed, [*strata, f"pmod(draw, {sample_size:d}) AS slot"], "min(draw) AS draw"
    )
    sampled_hashes = materialize_as_table(bucket_minima.select("draw"))
    return (
        possibly_matching(hashed, sampled_hashes, ["draw"])
        .distinct()
        .join(sampled_hashes, "draw")
    )
