"""Sentence-based licence detection, following German, Manabe and Inoue (2010).

Legal sentences are normalised and mapped to known sentence ids. Ordered rules then map sequences of ids to licences.
SPDX tags name their licences directly and specify whether all or any one of them applies. The whole scan is a single
projection, with no shuffle and no Python UDFs.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal, literal_list
from ratingsnap.llm import license_catalog as catalog
from ratingsnap.llm.documents import TEXT, let

UNKNOWN = "unknown"

# Sentences end at terminal punctuation (except after an abbreviation) or at a line with at most comment markers.
SENTENCE_END = r"(?<=[.!?])(?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s+|\n[ \t\r#*/;=-]*+\n"

_TERM = r"[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?"
_OPERATOR = r"(?:and|or|with)\b"
_OPERAND = rf"[( \t]*+{_TERM}[) \t]*+"
# Matches a lower-case SPDX tag and captures its licence expression.
SPDX_TAG = (
    rf"spdx-license-identifier:({_OPERAND}(?:{_OPERATOR}{_OPERAND})*+(?:{_OPERATOR})?)"
)

# Unrecognised terms could forbid anything, so they rank as the most restrictive.
_RANKED_CATEGORIES = [*catalog.CATEGORIES, UNKNOWN]
_UNKNOWN_RANK = _RANKED_CATEGORIES.index(UNKNOWN)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``licenses`` sorted by name, ``category`` and ``sentences``.

    ``sentences`` holds the sentence ids passed to the rules. ``category`` comes from the most restrictive licence,
    except that an SPDX ``OR`` resolves to its least restrictive option. It is ``unknown`` if unknown terms also apply,
    or if a sentence mentions a licence but no rule matches, and ``none`` if nothing is found. Grants in negations,
    conditions, promises or questions yield no licence. "All rights reserved" counts only if no other terms are stated,
    but an explicit ban on copying, on model training or on all purposes but one makes any text ``restricted``.

    Texts are scanned in full regardless of length; null and empty texts have no licence. Rows with null or duplicate
    ids are processed like any other. Other columns are ignored, and empty input gives empty output.
    """
    # Wrap these expressions in generators so each is evaluated once per row, however often later columns reference it.
    parsed = docs.selectExpr("doc_id", f"inline(array({_sentences_and_tags_sql()}))")
    matches_sql = f"IF(size(sentences) = 0, array(), {_rule_matches_sql()})"
    matched = parsed.selectExpr("*", f"explode(array({matches_sql})) AS found")
    tagged_sql = f"array_compact(transform(flatten(tags), token -> {_license_name_sql('token')}))"
    granted_sql = f"IF(size(found) > 1 OR size(tags) > 0, array_remove(found, '{catalog.RESERVED}'), found) AS granted"
    return matched.selectExpr("*", granted_sql).selectExpr(
        "doc_id",
        f"sort_array(array_union(granted, {tagged_sql})) AS licenses",
        f"{_category_sql()} AS category",
        "sentences",
    )


def _sentences_and_tags_sql() -> str:
    """Build SQL that extracts a text's sentence ids (``sentences``) and the tokens of each SPDX tag (``tags``)."""
    normalised = reduce(
        lambda expr, step: f"regexp_replace({expr}, {literal_list(step)})",
        catalog.NORMALISATIONS,
        "part",
    )
    # Headings and list items often lack terminal punctuation, so one sentence may match several patterns.
    match_positions = ", ".join(
        f"struct(regexp_instr(words, {literal(f'(?<![^ ])(?:{pattern})(?![^ ])')}) AS place, {literal(name)} AS name)"
        for name, pattern in catalog.SENTENCE_PATTERNS.items()
    )
    known_ids = (
        f"sort_array(filter(array({match_positions}), match -> match.place > 0)).name"
    )
    ids = let(
        "known",
        known_ids,
        f"IF(size(known) = 0 AND contains(words, 'license'), array('{UNKNOWN}'), known)",
    )
    masked_text = (
        rf"regexp_replace(lowered, {literal(SPDX_TAG)}, '\n\n{catalog.SPDX_TAG}\n\n')"
    )
    candidates = f"filter(split({masked_text}, {literal(SENTENCE_END)}), part -> {_has_legal_words_sql('part')})"
    sentence_ids = f"flatten(transform({candidates}, part -> {let('words', f'trim({normalised})', ids)}))"

    # SPDX exceptions only add permissions to a licence, so they are safe to strip.
    stripped_tag = (
        r"regexp_replace(tag, r'\bwith +[a-z0-9.-]*(?:exception|note)[a-z0-9.-]*', '')"
    )
    tokens = f"regexp_extract_all({stripped_tag}, {literal(f'[()]|{_TERM}')}, 0)"
    tags = (
        f"transform(regexp_extract_all(lowered, {literal(SPDX_TAG)}), tag -> {tokens})"
    )
    to_struct = "struct({} AS sentences, {} AS tags)".format
    result = f"IF({_has_legal_words_sql('lowered')}, {to_struct(sentence_ids, tags)}, {to_struct('array()', 'array()')})"
    return let("lowered", f"lower({TEXT})", result)


def _has_legal_words_sql(text: str) -> str:
    return " OR ".join(
        f"contains({text}, {literal(word)})" for word in catalog.LEGAL_WORDS
    )


def _rule_matches_sql() -> str:
    """Build SQL for the matched licences: encode ids as ``<one><two>``, then replace rule matches with ``[licence]``."""
    rules = ", ".join(
        f"array({literal_list([_build_rule_pattern(ids), f'[{name}]'])})"
        for name, ids in catalog.RULES
    )
    encoded_ids = "'<' || array_join(sentences, '><') || '>'"
    rewritten = f"aggregate(array({rules}), {encoded_ids}, (rest, rule) -> regexp_replace(rest, rule[0], rule[1]))"
    return rf"array_distinct(regexp_extract_all({rewritten}, r'\[(.+?)\]'))"


def _build_rule_pattern(sentence_ids: Sequence[str]) -> str:
    gap_pattern = f"(?:<(?:{'|'.join([UNKNOWN, *catalog.NEUTRAL_SENTENCES])})>){{0,{catalog.MAX_GAP}}}?"
    return gap_pattern.join(rf"<\Q{sentence_id}\E>" for sentence_id in sentence_ids)


def _license_name_sql(token: str) -> str:
    """Build SQL that maps an SPDX token to its licence name, or null if it is not recognised."""
    names = literal_list(
        chain.from_iterable(
            (name.lower(), name) for name in catalog.CATEGORY_BY_LICENSE
        )
    )
    return (
        f"map({names})[replace(replace({token}, '-only'), '+', '{catalog.OR_LATER}')]"
    )


def _license_rank_sql(name_sql: str) -> str:
    ranks = literal_list(
        chain.from_iterable(
            (name, _RANKED_CATEGORIES.index(category))
            for name, category in catalog.CATEGORY_BY_LICENSE.items()
        )
    )
    return f"coalesce(map({ranks})[{name_sql}], {_UNKNOWN_RANK})"


def _tag_rank_sql() -> str:
    """Build SQL for the restrictiveness rank of a ``tag``. Truncated or unbalanced expressions rank as unknown.

    The stack holds two ranks per open parenthesis: the most restrictive term since the last ``OR``, and the least
    restrictive alternative before it.
    """
    new_frame = f"array(0, {_UNKNOWN_RANK})"
    rank = "least(held[0], held[1])"
    stack_from = "slice(held, {}, size(held))".format
    step = f"""CASE
        WHEN token = '(' THEN {new_frame} || held
        WHEN token = ')' THEN IF(size(held) > 2, array(greatest({rank}, held[2])) || {stack_from(4)}, NULL)
        WHEN token = 'or' THEN array(0, {rank}) || {stack_from(3)}
        WHEN token IN ('and', 'with') THEN held
        ELSE array(greatest(held[0], {_license_rank_sql(_license_name_sql("token"))})) || {stack_from(2)} END"""
    is_complete = "size(held) = 2 AND element_at(tag, -1) NOT IN ('and', 'or', 'with')"
    return f"aggregate(tag, {new_frame}, (held, token) -> {step}, held -> IF({is_complete}, {rank}, {_UNKNOWN_RANK}))"


def _category_sql() -> str:
    ranks = f"transform(granted, name -> {_license_rank_sql('name')}) || transform(tags, tag -> {_tag_rank_sql()})"
    max_rank = f"IF(array_contains(sentences, '{catalog.UNKNOWN_TERMS}'), {_UNKNOWN_RANK}, array_max({ranks}))"
    has_unmatched = f"size(array_except(sentences, array({literal_list([*catalog.NEUTRAL_SENTENCES, 'any later version'])}))) > 0"
    return f"coalesce(get(array({literal_list(_RANKED_CATEGORIES)}), {max_rank}), IF({has_unmatched}, '{UNKNOWN}', 'none'))"
