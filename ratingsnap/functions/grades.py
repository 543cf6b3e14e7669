"""SQL expressions that parse a grade label into its reporting bucket, numeric level and notch."""


def grade_bucket(label: str) -> str:
    """Return the reported grade: the leading digit if any (``4+`` -> ``4``, ``10`` -> ``1``), else the label."""
    return rf"IF({label} RLIKE r'\A\p{{Nd}}', left({label}, 1), coalesce({label}, ''))"


def grade_level(label: str) -> str:
    """Parse the leading ASCII digits as a level from 1 to 10, or null if invalid. Higher is worse."""
    return (
        f"CAST(nullif(regexp_extract({label}, '^0*(10|[1-9])(?![0-9])', 1), '') AS INT)"
    )


def grade_notch(label: str) -> str:
    """Return the notch within a level: -1 for ``+`` (better), 1 for ``-`` (worse), else 0."""
    return f"CASE right({label}, 1) WHEN '+' THEN -1 WHEN '-' THEN 1 ELSE 0 END"
