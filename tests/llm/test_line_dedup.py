import random
from collections import Counter
from os.path import commonprefix

import pytest

from ratingsnap.llm.line_dedup import (
    RepeatThresholds,
    deduplicate_lines,
    drop_repeated_lines,
)
from ratingsnap.llm.suffix_array import SuffixArray
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows

LENIENT_RULE = RepeatThresholds(min_lines=2, long_line_chars=20, boilerplate_copies=10)


def reference_dedup(rows: list[tuple], min_lines: int) -> list[tuple]:
    """Deduplicate lines in corpus order by tracking every sliding window seen so far."""
    seen, results = set(), []
    line_counts = Counter(
        line.strip(" \t\r") for _, text in rows for line in text.split("\n")
    )
    for doc_id, text in rows:
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        duplicate_positions = set()
        for start, (_, first_line) in enumerate(non_blank):
            for width in {
                min_lines,
                (
                    1
                    if len(first_line) >= 20 or line_counts[first_line] >= 10
                    else min_lines
                ),
            }:
                window = tuple(line for _, line in non_blank[start : start + width])
                if len(window) == width:
                    duplicate_positions.update(
                        range(start, start + width) if window in seen else ()
                    )
                    seen.add(window)
        removed = {non_blank[position][0] for position in duplicate_positions}
        for position in duplicate_positions & {
            position - 1 for position in duplicate_positions
        }:
            removed.update(range(non_blank[position][0], non_blank[position + 1][0]))
        results.append(
            (
                doc_id,
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
                len(removed),
            )
        )
    return results


def test_ranks_and_common_prefixes_match_sorted_suffixes(spread_spark):
    rng = random.Random(3)
    base = [rng.randint(-1, 1) for _ in range(90)]
    sequences = [
        base,
        base[:70] + [1, 1],
        base[20:],
        base,
        [0] * 64,
        [0] * 33,
        [1],
        [0, 1] * 20,
    ]
    suffixes = {
        1000 * n + offset: seq[offset:]
        for n, seq in enumerate(sequences)
        for offset in range(len(seq))
    }
    rows = [
        (pos, len(suffix), len(suffix) + pos % 1000, (suffix[0] << 61,))
        for pos, suffix in suffixes.items()
    ]
    schema = "place long, remaining long, length long, symbol struct<high: long>"
    suffix_array = SuffixArray(spread_spark.createDataFrame(rows, schema))

    ordered = sorted(suffixes.values())
    assert dict(suffix_array.ranks().collect()) == {
        pos: ordered.index(suffix) for pos, suffix in suffixes.items()
    }
    ranks = {ordered.index(suffix) for suffix in ordered}
    expected = {
        rank: len(commonprefix(ordered[rank - 1 : rank + 1])) if rank else 0
        for rank in ranks
    }
    assert (
        dict(suffix_array.common_prefixes().select("rank", "lcp").collect()) == expected
    )


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_dedup_matches_sliding_window_reference(spark, min_lines):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        "a\r",
        *(generate_text(rng, 2) for _ in range(25)),
        *(generate_text(rng, 55) for _ in range(3)),
    ]
    documents = [rng.choices(line_pool, k=rng.randint(1, 5)) for _ in range(30)]
    for _ in range(30):
        documents.append(
            [
                generate_text(rng, 4),
                *rng.choice(documents)[rng.randint(0, 1) : 7],
                rng.choice(line_pool),
            ]
        )
    rng.shuffle(documents)
    rows = list(enumerate(map("\n".join, documents)))
    thresholds = (
        RepeatThresholds(min_lines, long_line_chars=20, boilerplate_copies=10)
        if min_lines > 1
        else RepeatThresholds()
    )
    result_df = deduplicate_lines(corpus(spark, rows), thresholds).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_dedup(rows, min_lines))


def test_removes_maximal_runs_and_preserves_edge_case_rows(spark):
    passage = generate_text(random.Random(0), 300_000)
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\nb\n\nc\nd\ny\na"),
        (3, "a\nb"),
        (4, "z\nz\nz\nz"),
        (5, passage),
    ]
    docs = corpus(
        spark, [*rows, (6, f"own\n{passage}"), (None, "c\nd\nlast"), *EDGE_CASE_ROWS]
    )
    changed = (
        deduplicate_lines(docs, LENIENT_RULE).filter("n_removed_lines > 0").collect()
    )
    assert sort_rows(
        (row.doc_id, row.text, sort_rows(row.removed_runs)) for row in changed
    ) == [
        (2, "x\ny\na", [(1, 5)]),
        (3, "", [(0, 2)]),
        (4, "z", [(1, 4)]),
        (6, "own", [(1, 2)]),
        (None, "last", [(0, 2)]),
    ]
    deduped_df = drop_repeated_lines(docs, LENIENT_RULE)
    assert deduped_df.columns == docs.columns
    expected = [
        rows[0],
        (2, "x\ny\na"),
        (4, "z"),
        rows[4],
        (6, "own"),
        (None, "last"),
        *EDGE_CASE_ROWS,
    ]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_removes_single_short_line_at_boilerplate_threshold(spark):
    frequent = [(doc_id, f"own {doc_id}\nShare this") for doc_id in range(10)]
    rare = [(doc_id, f"own {doc_id}\nYes.") for doc_id in [*range(10, 19), 18]]
    result_df = deduplicate_lines(corpus(spark, frequent + rare), LENIENT_RULE).select(
        "doc_id", "text"
    )
    deduped_rows = [(doc_id, f"own {doc_id}") for doc_id in range(1, 10)]
    assert sort_rows(result_df.collect()) == sort_rows(
        [frequent[0], *deduped_rows, *rare]
    )


@pytest.mark.parametrize("size", [2, 40])
def test_defaults_remove_duplicates_regardless_of_corpus_size(spark, size):
    rows = [(doc_id, f"own {doc_id}\nYes.") for doc_id in range(size)]
    result_df = deduplicate_lines(corpus(spark, rows)).select("doc_id", "text")
    assert sorted(result_df.collect()) == [
        rows[0],
        *((doc_id, f"own {doc_id}") for doc_id in range(1, size)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(corpus(spark, [])).collect() == []
