"""Parse the context, an encoded key that links a scenario to an entity version and its statements.

A well-formed context has the format::

    <financial id>:<n>#<entity id>;<entity version>#0#<statement id>:<statement version>;...

For example, ``7:1#42;3#0#11:1;12:4;`` references financial set 7, entity version 3 and statements 11 and 12.
"""

from ratingsnap.functions.literals import literal_list
from ratingsnap.functions.text import to_int

# Placeholder contexts that, like null, contain no references.
BLANK_CONTEXTS = ("", "###")


def is_blank(context: str) -> str:
    """Check whether the context is null or a blank placeholder. The result is never null."""
    return f"({context} IS NULL OR {context} IN ({literal_list(BLANK_CONTEXTS)}))"


def financial_id(context: str) -> str:
    """Extract the integer before the first ``:``, defaulting to 0."""
    id_expr = f"left({context}, instr({context}, ':') - 1)"
    return f"CAST(coalesce({to_int(id_expr)}, 0) AS BIGINT)"


def entity_version(context: str) -> str:
    """Extract the integer between the first ``;`` (or the start) and the next ``#``.

    The result is null for a blank context, and 0 if the version is missing or unparseable.
    """
    suffix_expr = f"substr({context}, instr({context}, ';') + 1)"
    version_expr = f"left({suffix_expr}, instr({suffix_expr}, '#') - 1)"
    return f"IF({is_blank(context)}, NULL, coalesce({to_int(version_expr)}, 0))"


def statement_ids(context: str) -> str:
    """Extract the distinct statement ids after the last ``#`` as an array.

    Trailing empty ids are ignored. Any other unparseable id results in an empty array.
    """
    raw_ids = f"split(trim(TRAILING ';' FROM array_join({_extract_list_fields(context, 1)}, ';')), ';')"
    ids = f"transform({raw_ids}, text -> CAST({to_int('text')} AS BIGINT))"
    # Filter a single-element array to validate and return the list without parsing it twice.
    return f"array_distinct(flatten(filter(array({ids}), ids -> forall(ids, id -> id IS NOT NULL))))"


def pinned_version(context: str, statement_id: str) -> str:
    """Return the highest parseable version listed for the statement, or null if there is none."""
    version_expr = f"IF({to_int('id')} = {statement_id}, {to_int('version')}, NULL)"
    return f"array_max(zip_with({_extract_list_fields(context, 1)}, {_extract_list_fields(context, 2)}, (id, version) -> {version_expr}))"


def _extract_list_fields(context: str, group_index: int) -> str:
    """Extract the text before (group 1) or after (group 2) the first colon of each list entry that has one."""
    return f"regexp_extract_all(substring_index({context}, '#', -1), '(?:^|;)([^;:]*+):([^;]*+)', {group_index})"
