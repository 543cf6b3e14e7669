"""SQL expressions that parse IDs, flags and codes stored as strings in the warehouse."""

from string import ascii_lowercase, ascii_uppercase

from ratingsnap.functions.literals import literal_list

# Accepted boolean values in a string column.
TRUE_WORDS = ("t", "true", "y", "yes", "on", "1")
FALSE_WORDS = ("f", "false", "n", "no", "off", "0")

# A plain cast would also accept tabs, line breaks and other control characters around the digits.
_INTEGER_PATTERN = r"r'\A *[+-]?[0-9]+ *\z'"


def to_int(text: str) -> str:
    """Parse ASCII digits, with optional sign and surrounding spaces, as a 32-bit integer, or null if invalid."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS INT), NULL)"


def to_bigint(text: str) -> str:
    """Parse a 64-bit integer using the same rules as :func:`to_int`."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS BIGINT), NULL)"


def to_flag(text: str) -> str:
    """Parse a boolean, ignoring case and surrounding spaces. Unrecognized values become null."""
    normalized = f"lower(trim(CAST({text} AS STRING)))"
    return (
        f"CASE WHEN {normalized} IN ({literal_list(TRUE_WORDS)}) THEN true "
        f"WHEN {normalized} IN ({literal_list(FALSE_WORDS)}) THEN false END"
    )


def normalize_code(text: str) -> str:
    """Normalize a code for comparison by trimming spaces and uppercasing ASCII letters only."""
    return f"translate(trim({text}), '{ascii_lowercase}', '{ascii_uppercase}')"
