"""All addresses, numbers and names in this file are synthetic test data."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ratingsnap.llm.pii import LEARNED_KIND, bootstrap_patterns, find_mentions, find_pii
from ratingsnap.llm.queries import build_span_report
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, sort_rows


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "@b.c",
    "1.2",
    ".255",
    ".256",
    ".000000000007",
    "4242",
    "4242 4242",
    "+1",
    "(555)",
    "00",
    *"@._- é😀\n",
]


def plain_report(doc_id: int | None, text: str | None) -> tuple:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    counts = [
        sum(rule_index == i for _, rule_index, _ in matches)
        for i in range(len(REFERENCE_RULES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(
            ",".join(span for *_, span in sorted(matches)).encode()
        ).hexdigest(),
    )


def test_seeds_match_regex_reference(spread_spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.999.1.2.3.4", "999.1.2.3.4", "é 1.2.3.4" * 20_000]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (7, texts[-3]),
        (None, texts[-4]),
        *EDGE_CASE_ROWS,
    ]
    expected = [plain_report(*row) for row in rows]
    report_df = build_span_report(
        find_pii(corpus(spread_spark, rows)), list(REFERENCE_RULES)
    )
    assert sort_rows(report_df.drop("spans").collect()) == sort_rows(expected)
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3, 4))


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    size = 200_000
    texts = [
        "1" * size,
        "1 " * size,
        "a" * size + " @",
        "a@b" + ".c" * size,
        "+1" + " " * size,
        "a(+" * size + " 1",
    ]
    actual = dict(find_pii(corpus(spark, list(enumerate(texts)))).collect())
    assert actual == {
        0: [],
        1: [],
        2: [],
        3: [("email", 0, 3 + 2 * size)],
        4: [],
        5: [],
    }


def find_learned_pii(spark, texts: list[str], **options) -> list[str]:
    rows = find_pii(corpus(spark, list(enumerate(texts))), **options).collect()
    return sorted(
        texts[row.doc_id][start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind == LEARNED_KIND
    )


def test_high_confidence_patterns_find_identifiers_that_bootstrap_new_patterns(spark):
    handles = [f"user_{i:04d}" for i in range(24)]
    texts = [f"Please reach me at person{i}@example.invalid today." for i in range(300)]
    texts += [
        f"Or reach me at {handle} instead. My login: {handle}" for handle in handles
    ]
    texts += [
        "Just reach me at (555) 010-4477, thanks.",
        "My login: X9-77812",
        "Seen elsewhere: user_0003.",
    ]
    # Contexts that mostly match non-PII, or only duplicates of one seed, must stay below the confidence threshold.
    non_pii_texts = [f"See order A-{i:06d} below." for i in range(30)] + [
        "Copied from build-20240101 too."
    ]
    texts += [
        *non_pii_texts,
        "See order help@example.invalid below.",
        *["Copied from 10.0.0.1 too."] * 50,
    ]

    assert find_learned_pii(spark, texts) == sorted(
        [*handles, *handles, "user_0003", "(555) 010-4477", "X9-77812"]
    )
    patterns = dict(
        bootstrap_patterns(find_mentions(corpus(spark, list(enumerate(texts)))))[
            0
        ].collect()
    )
    assert patterns["me at _"] > patterns["my login: _"] >= 0.8 and not {
        "see order _",
        "at _",
    } & set(patterns)


def test_instances_are_scored_on_all_contexts_and_have_no_length_limit(spark):
    word = "contact" * 20
    long_identifiers = ["k" * 120 + "7" * 80, "9" + "z" * 5000]
    texts = [f"{word} at person{i}@example.invalid" for i in range(40)]
    texts += [f"{word} at {value}" for value in [*long_identifiers, "10:30am"]]
    texts += ["The train leaves at 10:30am", f"re{word} at gate-77b"]
    assert find_learned_pii(spark, texts) == sorted(long_identifiers)


def test_trust_propagates_through_long_pattern_chain(spark):
    labels = ["mail", "login", "badge", "locker", "permit", "alias", "token"]
    groups = [
        [f"p{n}@example.invalid" for n in range(9)],
        *([f"id{k}-00{n}" for n in range(8 - k)] for k in range(7)),
    ]
    texts = [
        f"{label}: {value}"
        for k, label in enumerate(labels)
        for value in groups[k] + groups[k + 1]
    ]
    assert set(find_learned_pii(spark, texts, min_confidence=0.5)) == {
        value for group in groups[1:] for value in group
    }


def reference_bootstrap(
    mentions: list[tuple], min_confidence: float
) -> tuple[set[str], dict[int, float]]:
    """Accept one pattern per iteration, recomputing all trust scores each time."""
    seeds = {row[0] for row in mentions if row[1]}
    contexts = defaultdict(set)
    instances = defaultdict(set)
    for instance, _, patterns in mentions:
        for pattern in patterns:
            contexts[instance].add(tuple(patterns))
            instances[pattern].add(instance)
    accepted = set()
    while True:
        trust = {
            i: sum(not accepted.isdisjoint(c) for c in ctxs) / len(ctxs)
            for i, ctxs in contexts.items()
        }
        trust |= dict.fromkeys(seeds, 1)
        confidences = {
            p: sum(trust[i] >= 0.5 for i in matches) / (len(matches) + 1)
            for p, matches in instances.items()
        }
        candidates = {
            pattern
            for pattern, confidence in confidences.items()
            if confidence >= min_confidence
        } - accepted
        if not candidates:
            return accepted, {
                instance: score for instance, score in trust.items() if score
            }
        accepted.add(min(candidates))


def test_bootstrap_matches_reference_on_random_graph(spread_spark):
    rng = random.Random(17)
    instances = [rng.randrange(500) for _ in range(1100)]
    mentions = [
        (i, i < 130, [f"p{n}" for n in rng.sample(range(260), rng.randint(0, 2))])
        for i in instances
    ]
    mentions_df = spread_spark.createDataFrame(
        mentions * 2, "instance long, is_seed boolean, patterns array<string>"
    )
    actual_patterns, actual_trust = (
        dict(df.collect()) for df in bootstrap_patterns(mentions_df, 0.5)
    )
    expected_patterns, expected_trust = reference_bootstrap(mentions, 0.5)
    assert set(actual_patterns) == expected_patterns and actual_trust == pytest.approx(
        expected_trust
    )
    assert 20 < len(expected_patterns) < 200


def test_empty_input_returns_no_rows(spark):
    assert find_pii(corpus(spark, [])).collect() == []
