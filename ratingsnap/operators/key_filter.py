"""Bloom filter pruning to reduce the shuffle size of selective joins.

The filter is built from the keys in ``wanted`` and represented as a sparse table: each key sets four bits in one 64-bit
word, and only non-zero words have a row. The table grows with the key count but is capped at the configured word count,
so it can always be broadcast. Too many keys only increase the false positives that reach the exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.operators.reduce import aggregate

# At most 32 MB of word indexes and bits. The false positive rate is 1% at 10 million keys and 1 in 6 at 30 million.
DEFAULT_FILTER_WORDS = 1 << 21
FILTER_WORDS_CONFIG_KEY = "spark.ratingsnap.keyFilterWords"


def possibly_matching(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose keys occur in ``wanted``, plus any false positives. Null keys match each other."""
    return _apply_bloom_filter(rows, wanted, keys, "semi")


def surely_unmatched(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` that :func:`possibly_matching` filters out."""
    return _apply_bloom_filter(rows, wanted, keys, "anti")


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Align the key types: equal numbers have the same hash only if they have the same type.
    cast_keys = wanted.select(
        *(
            F.col(field.name).try_cast(field.dataType.simpleString())
            for field in rows.select(*keys).schema
        )
    )
    num_words = int(
        rows.sparkSession.conf.get(FILTER_WORDS_CONFIG_KEY, str(DEFAULT_FILTER_WORDS))
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 24) % {num_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_filter = aggregate(
        cast_keys.toDF(*keys),
        [f"{word_index} AS _word"],
        f"bit_or({bit_mask}) AS _bits",
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND ({bit_mask}) & ~_bits = 0"),
        how,
    )
