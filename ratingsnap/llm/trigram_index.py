"""A trigram inverted index, and translation of regular expressions into Boolean queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a text can match only if it contains certain
trigrams. Here a trigram is three bytes of UTF-8 with A-Z lower-cased, packed into one integer.

Patterns are parsed with ``re._parser``, so a query interprets a pattern exactly as the regex engine does. That module
is private to CPython; it has had this name since 3.11 and is tested here on 3.13.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingsnap.functions.literals import literal, literal_list
from ratingsnap.llm.batches import slices
from ratingsnap.llm.documents import DOC_KEY_TYPE, to_keyed_texts
from ratingsnap.operators.reduce import aggregate

# A subpattern that matches more strings than this is not enumerated. The query is less selective but still correct.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """A SQL predicate on a text's ``trigrams`` array. A query with no trigrams matches every text."""

    sql: str = "true"
    trigrams: frozenset[int] = frozenset()


def query_for(pattern: str) -> Query:
    """Build a query that is true for every text in which the pattern, compiled with ``re.ASCII``, has a match."""
    return _sequence_query(syntax.parse(pattern, re.ASCII))


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build posting lists in bounded chunks. Each row has a ``trigram`` and some of the ``docs`` that contain it.

    A full index supports any query; an index restricted to ``trigrams`` supports only queries over those trigrams.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 24, trigrams is None)
        is_indexed[list(trigrams or ())] = True
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            texts = chunk["text"].to_pylist()
            ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
            data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
            codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            offsets = np.flatnonzero(is_indexed[codes])
            rows = np.searchsorted(ends, offsets, side="right")
            pairs = np.unique(
                (codes[offsets].astype(np.int64) << 32 | rows)[
                    offsets + 3 <= ends[rows]
                ]
            )
            unique_codes, starts = np.unique(pairs >> 32, return_index=True)
            postings = pa.ListArray.from_arrays(
                np.append(starts, len(pairs)), chunk["doc"].take(pairs & 0xFFFFFFFF)
            )
            yield pa.record_batch(
                {"trigram": unique_codes.astype(np.int32), "docs": postings}
            )

    encoded = to_keyed_texts(docs).selectExpr("doc", "CAST(text AS BINARY)")
    return encoded.mapInArrow(
        build_postings, f"trigram int, docs array<{DOC_KEY_TYPE}>"
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Evaluate all queries in one pass. Return each matching ``doc`` with the names of the queries it ``satisfies``."""
    trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams}
    )
    postings = index.filter(f"trigram IN ({literal_list(trigrams)})").selectExpr(
        "trigram", "explode(docs) AS doc"
    )
    matches_sql = ", ".join(
        f"IF({query.sql}, {literal(name)}, NULL)" for name, query in queries.items()
    )
    by_doc = aggregate(postings, ["doc"], "collect_set(trigram) AS trigrams")
    return by_doc.selectExpr(
        "doc", f"array_compact(array({matches_sql})) AS satisfies"
    ).filter("size(satisfies) > 0")


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    clauses, prefixes = [], {""}
    for node in sequence:
        exact_strings = _spellings(*node)
        extended = _cross_concat(prefixes, exact_strings)
        if extended is None:
            clauses += [
                _contains_any(prefixes),
                Query() if exact_strings else _node_query(*node),
            ]
        prefixes = extended or exact_strings or {""}
    return _combine_queries("AND", [*clauses, _contains_any(prefixes)])


def _node_query(opcode, args) -> Query:
    if opcode is syntax.SUBPATTERN and not args[1] & re.UNICODE:
        return _sequence_query(args[3])
    if opcode is syntax.BRANCH:
        return _combine_queries("OR", map(_sequence_query, args[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        return _sequence_query([*args[2]] * min(args[0], 3))
    return Query()


def _spellings(opcode, args) -> set[str] | None:
    """Return every string a regex node can match, or None if there are too many to enumerate."""
    if opcode is syntax.LITERAL:
        return {chr(args)}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.IN:
        alternatives = [[member] for member in args]
    elif opcode is syntax.BRANCH:
        alternatives = args[1]
    elif opcode is syntax.SUBPATTERN and not args[1] & re.UNICODE:
        alternatives = [args[3]]
    elif opcode is syntax.MAX_REPEAT and args[:2] == (0, 1):
        alternatives = [[], args[2]]
    else:
        return None
    exact_strings = set()
    for alternative in alternatives:
        prefixes = {""}
        for node in alternative:
            prefixes = _cross_concat(prefixes, _spellings(*node))
            if prefixes is None:
                return None
        exact_strings |= prefixes
    return exact_strings if len(exact_strings) <= _MAX_EXACT_STRINGS else None


def _cross_concat(prefixes: set[str], suffixes: set[str] | None) -> set[str] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _contains_any(strings: set[str]) -> Query:
    def substring_query(substring: bytes) -> Query:
        codes = (
            int.from_bytes(substring[start : start + 3], "big")
            for start in range(len(substring) - 2)
        )
        return _combine_queries(
            "AND",
            (
                Query(f"array_contains(trigrams, {code})", frozenset([code]))
                for code in codes
            ),
        )

    return _combine_queries(
        "OR", (substring_query(string.encode().lower()) for string in sorted(strings))
    )


def _combine_queries(operator: str, queries: Iterable[Query]) -> Query:
    distinct = list(dict.fromkeys(queries))
    selective = [query for query in distinct if query.trigrams]
    if not selective or operator == "OR" and selective != distinct:
        return Query()
    sql = f" {operator} ".join(query.sql for query in selective)
    return Query(
        f"({sql})", frozenset().union(*(query.trigrams for query in selective))
    )
