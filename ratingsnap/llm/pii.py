"""Detect PII by bootstrapping from well-formed identifiers, using only Spark's built-in functions.

Validated email addresses, IP addresses, card numbers and phone numbers are the seeds. The surrounding words yield
context patterns such as ``reach me at _``. Patterns and the identifier-like strings they surround form a bipartite
graph, over which trust scores propagate until convergence. An instance's trust is the fraction of its contexts that
contain an accepted pattern, and a pattern is accepted once enough of its instances have a trust of at least 0.5.
Instances with a trust above 0.5 are reported as personal identifiers, even if no rule describes their format.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal, literal_list
from ratingsnap.llm.documents import to_keyed_texts, let
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate, union_by_name
from ratingsnap.workspace import materialize_as_table

MIN_CONFIDENCE = 0.8
# Shorter strings with a digit are mostly years, amounts and ordinals.
MIN_IDENTIFIER_CHARS = 6

_NEUTRAL_TRUST = 0.5


@dataclass(frozen=True)
class Recognizer:
    """A regex ``pattern`` with a SQL prefilter and validator.

    ``hint`` is a cheap predicate that must hold for any text with a match. ``check`` validates the matched ``value``.
    """

    pattern: str
    hint: str
    check: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]+', '')"
_LUHN_TERMS = "(digit, place) -> IF(place % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0))"
_LUHN = f"aggregate(transform(split(reverse({_DIGITS}), ''), {_LUHN_TERMS}), 0, (sum, term) -> sum + term) % 10 = 0"

# Quantifiers are possessive and anchored to the start of a run, so long runs match in linear time without recursion.
SEED_RECOGNIZERS = {
    "email": Recognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
    ),
    "ip": Recognizer(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "text RLIKE '[0-9][.][0-9]+[.][0-9]'",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    "card": Recognizer(
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "true",
        f"IF(length({_DIGITS}) <= 19, {_LUHN}, false)",
    ),
    "phone": Recognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
}

# Candidate identifiers: a token containing a digit or an @, plus any trailing digit groups.
LEARNED_KIND = "identifier"
_CANDIDATE_RECOGNIZER = Recognizer(
    r"(?<![\p{L}\p{N}_.@-])[(+]?(?=[A-Za-z._-]*+[0-9@])@?\w++"
    r"(?:(?:[.@/:-]|(?<=[0-9])\)? ?\(?(?=[0-9]))\w++)*+",
    "true",
    f"length(value) >= {MIN_IDENTIFIER_CHARS}",
)
_RECOGNIZERS = {**SEED_RECOGNIZERS, LEARNED_KIND: _CANDIDATE_RECOGNIZER}
_WORD = r"\P{L}*+\p{L}++"


def find_pii(docs: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Return each input row's ``doc_id`` and PII ``spans`` of ``(kind, start, end)``, sorted by start and then kind.

    Seed matches of the same kind are leftmost and non-overlapping; a match that fails validation is dropped without a
    retry. A learned ``identifier`` has at least six characters, is reported in any context, and never overlaps a seed.
    Offsets are in code points and the end is exclusive. Texts, words and identifiers are never truncated, and null and
    empty texts have no spans. Rows with null or duplicate ids are scanned normally, and duplicates do not increase
    trust. Other columns are ignored, and empty input produces empty output.
    """
    mentions = find_mentions(docs)
    _, trust_scores = bootstrap_patterns(mentions, min_confidence)
    pii_mentions = skew_join(
        mentions, trust_scores.filter(f"trust > {_NEUTRAL_TRUST}"), ["instance"], "semi"
    )
    sorted_spans_sql = f"sort_array(collect_list(struct(start, array_position(array({literal_list(_RECOGNIZERS)}), kind), kind, end)))"
    spans = aggregate(
        pii_mentions,
        ["doc"],
        f"transform({sorted_spans_sql}, span -> struct(span.kind, span.start, span.end)) AS spans",
    )
    with_spans = skew_join(to_keyed_texts(docs).select("doc"), spans, ["doc"], "left")
    return with_spans.selectExpr("doc.doc_id", "coalesce(spans, array()) AS spans")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Materialize all seed and candidate mentions with ``doc, kind, start, end``, ``instance`` and ``patterns``."""
    texts = to_keyed_texts(docs).filter("text RLIKE '[0-9@]'")
    matches = texts.selectExpr(
        "doc", f"inline(concat({', '.join(map(_matches_sql, _RECOGNIZERS))}))"
    ).distinct()
    end_offset = (
        "sum(skipped + length(value)) OVER (PARTITION BY doc, kind ORDER BY number)"
    )
    checks = " ".join(
        f"WHEN '{kind}' THEN {recognizer.check}"
        for kind, recognizer in _RECOGNIZERS.items()
    )
    with_offsets = matches.selectExpr("*", f"{end_offset} AS end").selectExpr(
        "*", "end - length(value) AS start"
    )
    valid_matches = with_offsets.filter(f"CASE kind {checks} END").selectExpr(
        "*", f"kind != '{LEARNED_KIND}' AS is_seed"
    )

    overlaps_previous_seed = (
        "max(IF(is_seed, end, NULL)) OVER (PARTITION BY doc ORDER BY start) > start"
    )
    overlaps_next_seed = "min(IF(is_seed, start, NULL)) OVER (PARTITION BY doc ORDER BY start DESC) < end"
    with_overlap_flag = valid_matches.selectExpr(
        "*", f"{overlaps_previous_seed} OR {overlaps_next_seed} AS overlaps"
    )
    mentions = with_overlap_flag.filter("is_seed OR overlaps IS NOT TRUE")
    instance_hash = "unhex(md5(lower(value))) AS instance"
    return materialize_as_table(
        mentions.selectExpr(
            "doc",
            "kind",
            "start",
            "end",
            "is_seed",
            instance_hash,
            _context_patterns_sql(),
        )
    )


def bootstrap_patterns(
    mentions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> tuple[DataFrame, DataFrame]:
    """Iterate to convergence and return the accepted ``(pattern, confidence)`` and nonzero ``(instance, trust)`` rows.

    A context is a distinct list of ``patterns`` around an instance. Seeds have trust 1; any other instance's trust is
    the fraction of its contexts that contain an accepted pattern. A pattern's confidence is ``trusted / (total + 1)``
    over its distinct instances, where trusted means a trust of at least 0.5, so neither a few instances nor many
    duplicates of one give high confidence. Neither score ever decreases, so iteration stops when no new pattern is
    accepted.
    """
    contexts = mentions.select("instance", "patterns").distinct()
    edges = contexts.selectExpr(
        "instance", "xxhash64(patterns) AS context", "explode(patterns) AS pattern"
    )
    edges = materialize_as_table(edges)
    trust_scores = seeds = materialize_as_table(
        mentions.filter("is_seed").selectExpr("instance", "1D AS trust").distinct()
    )
    confidence_sql = (
        f"count_if(trust >= {_NEUTRAL_TRUST}) / (count(*) + 1) AS confidence"
    )
    n_accepted = 0
    while True:
        edges_with_trust = skew_join(
            edges.select("instance", "pattern").distinct(),
            trust_scores,
            ["instance"],
            "left",
        )
        pattern_scores = aggregate(edges_with_trust, ["pattern"], confidence_sql)
        accepted_patterns = materialize_as_table(
            pattern_scores.filter(f"confidence >= {literal(min_confidence)}")
        )
        if n_accepted == (n_accepted := accepted_patterns.count()):
            return accepted_patterns, trust_scores
        edges_with_confidence = skew_join(edges, accepted_patterns, ["pattern"], "left")
        context_flags = aggregate(
            edges_with_confidence,
            ["instance", "context"],
            "count(confidence) > 0 AS is_accepted",
        )
        propagated_trust = aggregate(
            context_flags, ["instance"], "count_if(is_accepted) / count(*) AS trust"
        ).filter("trust > 0")
        trust_scores = materialize_as_table(
            aggregate(
                union_by_name(seeds, propagated_trust),
                ["instance"],
                "max(trust) AS trust",
            )
        )


def _matches_sql(kind: str) -> str:
    """Build SQL for a recognizer's matches in ``text``, with their context and preceding gap length (``skipped``)."""
    recognizer = _RECOGNIZERS[kind]
    match_struct = f"""struct('{kind}' AS kind, number, value, length(gaps[number]) AS skipped,
        reverse(regexp_extract(reverse(gaps[number]), r'^(?:{_WORD}){{1,2}}', 0)) AS before,
        regexp_extract(gaps[number + 1], r'^{_WORD}', 0) AS after)"""
    matches_with_context = let(
        "gaps",
        f"split(text, {literal(recognizer.pattern)})",
        f"transform(found, (value, number) -> {match_struct})",
    )
    matches = f"IF({recognizer.hint}, regexp_extract_all(text, {literal(recognizer.pattern)}, 0), array())"
    return let(
        "found", matches, f"IF(size(found) = 0, array(), {matches_with_context})"
    )


def _context_patterns_sql() -> str:
    """Build SQL for a mention's patterns: the two preceding words, one word on each side, and a label such as ``id:``.

    A single preceding word that is not a label, such as "at" or "of", is too common to be informative.
    """
    before, after = (
        rf"regexp_replace(lower({side}), r'\s+', ' ')" for side in ("before", "after")
    )
    previous_word = (
        f"nullif(reverse(regexp_extract(reverse({before}), r'^{_WORD}', 0)), '')"
    )
    patterns = f"""array(
        nullif({before}, last) || IF(last IS NULL, NULL, '_'),
        last || '_' || nullif({after}, ''),
        IF(last RLIKE '[:=#]', last || '_', NULL))"""
    return f"array_compact({let('last', previous_word, patterns)}) AS patterns"
