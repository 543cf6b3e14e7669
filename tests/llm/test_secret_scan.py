"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

import duckdb
import pytest

from ratingsnap.llm.queries import build_span_report
from ratingsnap.llm.secret_scan import FORMAT_RULES, RULES, SecretRule, find_secrets
from ratingsnap.llm.trigram_index import build_index, query_for, search
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows
from tests.support.tables import count_shuffled_rows

# Maps each generic secret kind to (regex, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    "PassWord",
    "passwd",
    "ſecret",
    "TOKEN",
    "api_key",
    "ApiKey",
    "AKIA",
    "MADEUP00",
    "0123abcd" * 2,
]
TEXT_FRAGMENTS += "=: \"'é😀\n"


def plain_report(doc_id: int | None, text: str | None) -> tuple:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    joined_spans = ",".join(span for *_, span in sorted(matches))
    counts = [
        sum(rule_index == i for _, rule_index, _ in matches)
        for i in range(len(REFERENCE_RULES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(joined_spans.encode()).hexdigest(),
        joined_spans,
    )


def test_indexed_scan_matches_full_scan(spread_spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(800)
    ]
    texts += [
        "token=abc token=abcdef",
        "AKIA" + "A" * 15,
        "AKIA" + "1" * 24,
        generate_text(rng, 300_000) + " secret:madeup",
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[-2]), *EDGE_CASE_ROWS]
    expected = [plain_report(*row) for row in rows]
    report_df = build_span_report(
        find_secrets(corpus(spread_spark, rows)), list(REFERENCE_RULES)
    )
    assert sort_rows(report_df.collect()) == sort_rows(expected)
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))


def test_each_format_rule_reports_its_span(spark):
    filler = "MadeUp" * 8
    texts = {
        "private_key": f"-----BEGIN MADEUP PRIVATE KEY-----\n{filler}\n-----END MADEUP PRIVATE KEY-----",
        "github_token": f"ghp_{filler}",
        "gitlab_token": f"glpat-{filler}",
        "slack_token": f"xoxb-{filler}",
        "stripe_key": f"sk_live_{filler}",
        "google_key": f"AIza{filler[:35]}",
        "npm_token": f"npm_{filler[:36]}",
        "storage_key": f"AccountKey={filler}==",
        "web_token": f"eyJ{filler}.eyJ{filler}.{filler}",
        "authorization": f"Authorization: Bearer {filler}",
        "url_password": "://nobody:made-up@",
    }
    rows = [
        (doc_id, f"é {texts[rule.kind]} end")
        for doc_id, rule in enumerate(FORMAT_RULES)
    ]
    actual = dict(find_secrets(corpus(spark, rows)).collect())
    assert actual == {
        doc_id: [(rule.kind, 2, 2 + len(texts[rule.kind]))]
        for doc_id, rule in enumerate(FORMAT_RULES)
    }


def test_spans_cover_entire_keys_and_passwords(spark):
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    line = "MadeUp+/" * 8
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,MADEUP"
    secrets = [
        f"{begin}\n{headers}\n\n{line}\n{end}",
        "\\n".join([begin, line, line, end]),
        '" +\n  "'.join([begin, *[line] * 20_000, end]),
        f"{begin}\n{headers}\n\n{line}\n{line}",
        f"://{'nobody' * 30}:{'made-up' * 72}@",
        "://:x@",
    ]
    rows = [
        (doc_id, f'key "{secret}" and so on') for doc_id, secret in enumerate(secrets)
    ]
    actual = sorted(find_secrets(corpus(spark, rows)).collect())
    assert [
        [text[span.start : span.end] for span in row.spans]
        for row, (_, text) in zip(actual, rows)
    ] == [[secret] for secret in secrets]


def test_only_candidates_are_shuffled(spread_spark, tmp_path):
    rows = [
        (doc_id, "password: made-up" if doc_id < 10 else f"line {doc_id:024d}")
        for doc_id in range(20_000)
    ]
    corpus(spread_spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spread_spark.read.parquet(str(tmp_path / "docs"))
    actual = []
    assert (
        count_shuffled_rows(
            spread_spark, lambda: actual.extend(find_secrets(docs).collect())
        )
        < 100
    )
    assert [row.spans[0].kind for row in sorted(actual)] == ["assign"] * 10 + [
        "hex"
    ] * 19_990


def test_only_rule_without_literals_requires_full_scan():
    assert [rule.kind for rule in RULES if not query_for(rule.pattern).trigrams] == [
        "hex"
    ]


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(7)
    regex_parts = (
        r"ab B é a? (?:ab|c) (ba)+ [ab] [^a] [a-c] . c* b{2,} \b (?!a) |".split()
    )
    texts = ["".join(rng.choices("aabbBcé ", k=9)) for _ in range(300)]
    lowercased = [text.encode().lower() for text in texts]
    trigrams = [
        [int.from_bytes(text[i : i + 3], "big") for i in range(len(text) - 2)]
        for text in lowercased
    ]
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE texts AS SELECT unnest(?) AS text, unnest(?) AS trigrams",
            [texts, trigrams],
        )
        for _ in range(300):
            pattern = rng.choice(["", "(?i)"]) + "".join(
                rng.choices(regex_parts, k=rng.randint(2, 5))
            )
            candidates = conn.sql(
                f"SELECT text FROM texts WHERE {query_for(pattern).sql}"
            ).fetchall()
            assert {
                (text,) for text in texts if re.search(pattern, text, re.ASCII)
            } <= set(candidates), pattern


def test_persisted_full_index_supports_new_rules(spark, tmp_path):
    docs = corpus(
        spark,
        [
            (1, "a PIN-code 1234"),
            (2, "pin-code unknown"),
            (3, "pin"),
            (4, "-code 1234"),
        ],
    )
    build_index(docs.coalesce(1)).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("pin", r"(?i)pin-code \d{4}")
    assert sorted(
        row.doc.doc_id
        for row in search(index, {"pin": query_for(rule.pattern)}).collect()
    ) == [1, 2]
    assert dict(find_secrets(docs, [rule], index).collect()) == {
        1: [("pin", 2, 15)],
        2: [],
        3: [],
        4: [],
    }
    assert dict(find_secrets(docs, [SecretRule("digits", r"\d+")]).collect())[4] == [
        ("digits", 6, 10)
    ]
    with pytest.raises(ValueError):
        find_secrets(docs, [rule, rule])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "ab")]])
def test_tables_without_trigrams_have_no_secrets(spark, rows):
    assert sort_rows(find_secrets(corpus(spark, rows)).collect()) == [
        (doc_id, []) for doc_id, _ in rows
    ]
