"""Deduplicate repeated runs of lines, keeping the first occurrence.

Each document is encoded as a sequence of 128-bit line hashes. A unique line cannot be part of a repeat, so it only
splits its document into shorter sequences. The longest-common-prefix (LCP) intervals of their suffix array give the
repeated runs, each extending as far as all its occurrences match. All but the earliest occurrence are removed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsnap.llm.documents import to_keyed_rows, to_keyed_texts, let, join_findings
from ratingsnap.llm.suffix_array import SuffixArray
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate
from ratingsnap.workspace import materialize_as_table

_PADDING = r"' \t\r'"


@dataclass(frozen=True)
class RepeatThresholds:
    """Thresholds for removing repeats. By default all repeats qualify, even single lines, regardless of corpus size.

    Short lines can repeat by chance. To keep them, raise the minimum run length ``min_lines``. A single line still
    qualifies if it has at least ``long_line_chars`` characters or ``boilerplate_copies`` occurrences, when set.
    """

    min_lines: int = 1
    long_line_chars: int | None = None
    boilerplate_copies: int | None = None

    def __post_init__(self):
        if self.min_lines < 1:
            raise ValueError("a run needs at least one line")


def deduplicate_lines(
    docs: DataFrame, thresholds: RepeatThresholds = RepeatThresholds()
) -> DataFrame:
    """Return one row per input row with ``doc_id``, deduplicated ``text``, ``n_removed_lines`` and ``removed_runs``.

    A run of lines is removed if it also starts earlier, ordered by ``doc_id`` and then line, in the same or another
    document. The first occurrence of every line is therefore kept. Comparison ignores leading and trailing spaces, tabs
    and CRs. Blank lines neither break a run nor count toward its length, and are removed only from inside a run. Each
    removed run is a ``(start, end)`` range of zero-based line numbers, end exclusive.

    Null and empty texts are unchanged, and long texts are searched in full. Null ids sort last, and ties on id are
    broken by text hash. Rows with the same id and text count as one document and get identical results. Other columns
    are ignored, and empty input gives empty output.
    """
    return _remove_duplicate_runs(docs.select("doc_id", "text"), thresholds).selectExpr(
        "row.doc_id",
        "text",
        "aggregate(removed_runs, 0L, (lines, run) -> lines + run.end - run.start) AS n_removed_lines",
        "removed_runs",
    )


def drop_repeated_lines(
    docs: DataFrame, thresholds: RepeatThresholds = RepeatThresholds()
) -> DataFrame:
    """Deduplicate text as in :func:`deduplicate_lines`, keeping all columns and dropping rows that lose every line."""
    deduplicated = _remove_duplicate_runs(docs, thresholds).filter("NOT emptied")
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_runs(docs: DataFrame, thresholds: RepeatThresholds) -> DataFrame:
    runs = _merge_overlapping_runs(
        _find_duplicate_runs(
            _find_repeated_lines(docs, thresholds), thresholds.min_lines
        )
    )

    lines_sql = r"split(row.text, '\n')"
    non_blank_indices = f"array_compact(transform({lines_sql}, (line, number) -> IF(btrim(line, {_PADDING}) = '', NULL, number)))"
    line_ranges = "transform(runs, run -> struct(filled[run.start] AS start, filled[run.end - 1] + 1 AS end))"
    with_runs = join_findings(to_keyed_rows(docs), runs).selectExpr(
        "row",
        "emptied IS TRUE AS emptied",
        f"IF(runs IS NULL, array(), {let('filled', non_blank_indices, line_ranges)}) AS removed_runs",
    )
    remaining_text = """array_join(flatten(zip_with(
        array_prepend(removed_runs.end, 0), array_append(removed_runs.start, size(lines)),
        (start, end) -> slice(lines, start + 1, end - start))), '\\n')"""
    return with_runs.selectExpr(
        "*",
        f"IF(size(removed_runs) = 0, row.text, {let('lines', lines_sql, remaining_text)}) AS text",
    )


def _find_repeated_lines(docs: DataFrame, thresholds: RepeatThresholds) -> DataFrame:
    """Find sequences of lines that each occur more than once. ``position`` indexes a document's non-blank lines."""
    non_blank_lines = rf"array_remove(transform(split(text, '\n'), line -> btrim(line, {_PADDING})), '')"
    line_hash = "struct(xxhash64(line) AS high, xxhash64(1, line) AS low)"
    is_long = _meets_threshold_sql("length(line)", thresholds.long_line_chars)
    line_structs = f"transform({non_blank_lines}, line -> struct({line_hash} AS symbol, {is_long} AS is_long))"
    by_document = materialize_as_table(
        to_keyed_texts(docs).selectExpr("doc", f"{line_structs} AS lines").distinct()
    )
    exploded = by_document.selectExpr(
        "doc", "size(lines) AS n_lines", "posexplode(lines) AS (position, line)"
    )
    lines = exploded.selectExpr("* EXCEPT (line)", "line.*")

    duplicate_counts = aggregate(lines, ["symbol"], "count(*) AS copies").filter(
        "copies > 1"
    )
    single_line_flag = f"is_long OR {_meets_threshold_sql('copies', thresholds.boilerplate_copies)} AS goes_alone"
    repeated = skew_join(lines, duplicate_counts, ["symbol"]).selectExpr(
        "* EXCEPT (is_long, copies)", single_line_flag
    )
    segmented = repeated.selectExpr(
        "*",
        "position - row_number() OVER (PARTITION BY doc ORDER BY position) AS stretch",
    )
    segment_window = "OVER (PARTITION BY doc, stretch)"
    remaining = f"max(position) {segment_window} - position + 1 AS remaining"
    with_lengths = segmented.selectExpr(
        "*", f"count(*) {segment_window} AS length", remaining
    )
    candidates = with_lengths.filter(
        f"length > 1 OR goes_alone OR {thresholds.min_lines} = 1"
    )
    ordered = candidates.sortWithinPartitions("doc", "position")
    return materialize_as_table(
        ordered.drop("stretch").withColumn("place", F.monotonically_increasing_id())
    )


def _meets_threshold_sql(value: str, threshold: int | None) -> str:
    return "false" if threshold is None else f"{value} >= {threshold:d}"


def _find_duplicate_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return ``doc``, ``n_lines``, ``start`` and ``end`` for every occurrence of a repeated run except the first."""
    suffixes = SuffixArray(lines.select("place", "remaining", "length", "symbol"))
    ranked = lines.select("place", "doc", "n_lines", "position", "goes_alone").join(
        suffixes.ranks(), "place"
    )
    join_filter = f"depth = {min_lines} OR goes_alone AND shared < {min_lines}"
    members = skew_join(
        ranked, suffixes.intervals({1, min_lines}), ["rank"], where=join_filter
    )
    end = f"int(position + IF(depth = {min_lines}, shared, 1)) AS end"
    occurrences = materialize_as_table(
        members.selectExpr(
            "depth", "interval", "doc", "n_lines", "position AS start", end
        )
    )
    earliest = aggregate(
        occurrences, ["depth", "interval"], "min(struct(doc, start)) AS earliest"
    )
    duplicates = skew_join(
        occurrences,
        earliest,
        ["depth", "interval"],
        where="struct(doc, start) > earliest",
    )
    return duplicates.select("doc", "n_lines", "start", "end")


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent duplicates into ``runs`` per document, flagging full coverage as ``emptied``."""
    preceding_window = "PARTITION BY doc ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_starts = duplicates.selectExpr(
        "*", f"IF(start <= max(end) OVER ({preceding_window}), NULL, start) AS opens"
    )
    grouped = with_starts.selectExpr(
        "* EXCEPT (start)",
        "max(opens) OVER (PARTITION BY doc ORDER BY start, end) AS first",
    )
    runs = aggregate(grouped, ["doc", "n_lines", "first AS start"], "max(end) AS end")
    agg_exprs = (
        "sort_array(collect_list(struct(start, end))) AS runs",
        "sum(end - start) = max(n_lines) AS emptied",
    )
    return aggregate(runs, ["doc"], *agg_exprs)
