"""A generalized suffix array built by prefix doubling, with longest common prefix (LCP) intervals.

Every step is an aggregation, a skew-safe join, a window over one sequence, or a window over a block of about sqrt(n)
of the n suffixes. This avoids sending all suffixes of a frequent symbol to one task. Each doubling is materialized.
"""

from math import isqrt

from pyspark.sql import DataFrame

from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.ordered import apply_blockwise_windows, previous, total_before
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize_as_table

# LCPs are computed in strides of 1, 32, 32 ** 2, ... symbols, which are prefix lengths already ranked by doubling.
_STRIDE_BITS = 5


class SuffixArray:
    """A suffix array over materialized rows of ``(place, remaining, length, symbol)``.

    ``place`` is a unique position that increments by one along a sequence of ``length`` symbols, and ``remaining`` is
    the length of the suffix starting there. ``symbol`` is a struct whose first field, ``high``, is a 64-bit hash. A
    suffix's ``rank`` is the number of smaller suffixes, so identical suffixes share a rank and form a single entry.
    """

    def __init__(self, symbols: DataFrame):
        num_suffixes, max_length = symbols.selectExpr(
            "count(*)", "coalesce(max(length), 0)"
        ).first()
        self._block = isqrt(num_suffixes) + 1
        # Level n ranks the first 2 ** n symbols. It omits sequences that were fully ranked at an earlier level.
        self._levels = [materialize_as_table(self._ranked_by_symbol(symbols))]
        while (prefix_length := 1 << len(self._levels) - 1) < max_length:
            pending = self._levels[-1].filter(f"length >= {prefix_length}")
            self._levels.append(
                materialize_as_table(self._doubled(pending, prefix_length))
            )

    def ranks(self) -> DataFrame:
        """Return the ``rank`` of the suffix starting at each ``place``."""
        return self._ranks_at(len(self._levels) - 1).select("place", "rank")

    def common_prefixes(self) -> DataFrame:
        """Return each distinct suffix's ``rank``, ``copies``, ``remaining`` length and ``lcp`` with its predecessor."""
        agg_exprs = [
            "count(*) AS copies",
            *(f"min({name}) AS {name}" for name in ("place", "remaining", "initial")),
        ]
        suffixes = materialize_as_table(
            aggregate(self._ranks_at(len(self._levels) - 1), ["rank"], *agg_exprs)
        )
        predecessors = suffixes.selectExpr(
            "rank + copies AS rank",
            "initial",
            "place AS other",
            "remaining AS other_left",
        )
        adjacent_pairs = suffixes.join(predecessors, ["rank", "initial"]).selectExpr(
            "rank", "place", "other", "least(remaining, other_left) AS most", "1 AS lcp"
        )
        for level in reversed(range(0, max(len(self._levels) - 1, 1), _STRIDE_BITS)):
            adjacent_pairs = self._extended(adjacent_pairs, level)
        with_lcp = suffixes.join(adjacent_pairs.select("rank", "lcp"), "rank", "left")
        return materialize_as_table(
            with_lcp.selectExpr(
                "rank", "copies", "remaining", "coalesce(lcp, 0) AS lcp"
            )
        )

    def intervals(self, depths: set[int]) -> DataFrame:
        """For each ``depth``, find the maximal intervals of two or more suffixes with an LCP of at least that length.

        Each row maps a ``rank`` to its ``interval``; ``shared`` is the LCP length of all suffixes in the interval.
        """
        suffixes = self.common_prefixes().selectExpr(
            "*", f"explode(array({', '.join(map(str, depths))})) AS depth"
        )
        with_starts = suffixes.filter("remaining >= depth").selectExpr(
            "*", "IF(lcp < depth, rank, NULL) AS opens"
        )
        forward_filled = apply_blockwise_windows(
            with_starts,
            ["depth"],
            f"rank DIV {self._block}",
            ["rank"],
            opened=previous("opens"),
        )
        members = materialize_as_table(
            forward_filled.selectExpr("*", "coalesce(opens, opened) AS interval")
        )
        agg_exprs = (
            "min(IF(lcp < depth, remaining, lcp)) AS shared",
            "sum(copies) AS suffixes",
        )
        repeats = aggregate(members, ["depth", "interval"], *agg_exprs).filter(
            "suffixes > 1"
        )
        return skew_join(members, repeats, ["depth", "interval"]).select(
            "rank", "depth", "interval", "shared"
        )

    def _ranked_by_symbol(self, symbols: DataFrame) -> DataFrame:
        counts = aggregate(symbols, ["symbol"], "count(*) AS size")
        block_sql = f"shiftright(symbol.high, {64 - self._block.bit_length()})"
        ranks = apply_blockwise_windows(
            counts, [], block_sql, ["symbol"], rank=total_before("size")
        )
        ranked = skew_join(symbols, ranks, ["symbol"])
        return ranked.selectExpr(
            "place", "remaining", "length", "rank", "rank AS initial"
        )

    def _doubled(self, ranked: DataFrame, prefix_length: int) -> DataFrame:
        """Run one doubling step, breaking rank ties by the rank of the suffix ``prefix_length`` symbols ahead."""
        next_rank_sql = f"lead(rank, {prefix_length}, -1) OVER (PARTITION BY place + remaining ORDER BY place)"
        rank_pairs = ranked.selectExpr("*", f"{next_rank_sql} AS onward")
        counts = aggregate(rank_pairs, ["rank", "onward"], "count(*) AS size")
        rank_offsets = apply_blockwise_windows(
            counts,
            ["rank"],
            f"onward DIV {self._block}",
            ["onward"],
            ahead=total_before("size"),
        )
        with_offsets = skew_join(rank_pairs, rank_offsets, ["rank", "onward"])
        return with_offsets.selectExpr(
            "place", "remaining", "length", "rank + ahead AS rank", "initial"
        )

    def _ranks_at(self, level: int) -> DataFrame:
        fully_ranked = (
            ranked.filter(f"length < {1 << index}")
            for index, ranked in enumerate(self._levels[:level])
        )
        return union_by_name(*fully_ranked, self._levels[level])

    def _extended(self, adjacent_pairs: DataFrame, level: int) -> DataFrame:
        """Extend each pair's known ``lcp`` in strides of ``2 ** level`` symbols for as long as their ranks match."""
        stride, ranks = 1 << level, self._ranks_at(level)
        max_step_sql = f"least(most, lcp + {stride << _STRIDE_BITS}L)"
        probes = adjacent_pairs.selectExpr(
            "* EXCEPT (lcp)",
            f"explode(sequence(bigint(lcp), {max_step_sql}, {stride}L)) AS step",
        )
        for side in ("place", "other"):
            rank_lookup = ranks.selectExpr("place AS probe", f"rank AS {side}_rank")
            probes = (
                probes.selectExpr("*", f"{side} + step AS probe")
                .join(rank_lookup, "probe", "left")
                .drop("probe")
            )
        first_mismatch_sql = f"min(IF(step + {stride} <= most AND place_rank = other_rank, NULL, step)) AS lcp"
        return aggregate(probes, ["rank", "place", "other", "most"], first_mismatch_sql)
