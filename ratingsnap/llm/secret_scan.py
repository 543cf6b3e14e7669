"""Detect credentials using a trigram index.

Each rule's regex is compiled to a Boolean trigram query that selects candidate documents from the posting lists, and
the regex runs only on those candidates. A rule with no required trigrams is run on every document without a shuffle.
Only the candidates' texts are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ratingsnap.llm.batches import flat_map_rows
from ratingsnap.llm.documents import to_keyed_texts, join_findings
from ratingsnap.llm.trigram_index import build_index, query_for, search
from ratingsnap.operators.key_filter import possibly_matching, surely_unmatched
from ratingsnap.operators.reduce import union_by_name
from ratingsnap.workspace import materialize_as_table


@dataclass(frozen=True)
class SecretRule:
    """A regex ``pattern`` run in ASCII mode. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Provider-agnostic secrets: assigned values, access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Match a key through its END line, including headers, escapes and quotes. A truncated key ends at its last data line.
_KEY_BODY = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]+-----"
_CUT_KEY_BODY = (
    r"(?:(?:\s|\\[nr])++(?:[A-Za-z0-9+/=]{16,}+|(?:Proc-Type|DEK-Info): [\w,-]++))*+"
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----(?:{_KEY_BODY}|{_CUT_KEY_BODY})",
    ),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{50,})"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("storage_key", r"AccountKey=[A-Za-z0-9+/]{40,}={0,2}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "authorization", r"(?i)authorization: *(?:bearer|basic) +[\w.+/=-]{16,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]*+:[^\s/@]++@"),
)

RULES = (*GENERIC_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each input row's ``doc_id`` and secret ``spans`` of ``(kind, start, end)``, sorted by start and then rule.

    Matches of one rule are leftmost and non-overlapping; matches of different rules may overlap. Offsets are in code
    points and the end is exclusive. Texts and secrets may be any length, and null and empty texts have no spans. Rows
    with null or duplicate ids are scanned normally. Other columns are ignored, and empty input produces empty output.

    ``index`` may be a precomputed full index of these documents. If omitted, one is built for the rules' trigrams.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("every rule needs a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := query_for(rule.pattern)).trigrams
    }
    texts = to_keyed_texts(docs)
    if queries:
        if index is None:
            index = build_index(
                docs,
                {trigram for query in queries.values() for trigram in query.trigrams},
            )
        candidates = materialize_as_table(search(index, queries))
        candidate_texts = join_findings(
            possibly_matching(texts, candidates, ["doc"]), candidates
        )
        annotated_texts = union_by_name(
            candidate_texts, surely_unmatched(texts, candidates, ["doc"])
        )
    else:
        annotated_texts = texts.selectExpr(
            "*", "CAST(NULL AS array<string>) AS satisfies"
        )
    verify = partial(
        _verify_candidates,
        rules,
        [rule.kind for rule in rules if rule.kind not in queries],
    )
    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return flat_map_rows(
        annotated_texts.select("doc.doc_id", "text", "satisfies"), verify, schema
    )


def _verify_candidates(
    rules: Sequence[SecretRule],
    unindexed: list[str],
    doc_id: int | None,
    text: str,
    satisfies: list[str] | None,
) -> Iterator[tuple]:
    candidate_kinds = unindexed + (satisfies or [])
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        if rule.kind in candidate_kinds
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group] or "") >= rule.min_length
    ]
    yield doc_id, sorted(spans, key=lambda span: span[1])
