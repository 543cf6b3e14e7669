"""Regex patterns for known licence sentences, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lower case, words and numbers separated by single spaces, the word "version" and
any trailing ".0" removed, and "¬" inserted before a granting verb in a negation, condition, promise or
question. Licences use their SPDX identifiers where available.
"""

# Licence categories, ordered from least to most restrictive.
CATEGORIES = "public_domain permissive weak_copyleft copyleft no_derivatives non_commercial reserved restricted".split()

RESERVED = "All-Rights-Reserved"
OR_LATER = "-or-later"

# Terms stated in a single sentence without naming a licence: name -> (category, sentence id).
_STATED_TERMS = {
    "Public-Domain": ("public_domain", "dedication"),
    "Non-Commercial": ("non_commercial", "non-commercial"),
    "Limited-Purpose": ("restricted", "limited purpose"),
    "No-Model-Training": ("restricted", "no training"),
    "No-Redistribution": ("restricted", "no redistribution"),
}

_PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"
_CC_SITE = "creativecommons org"
_CC = f"(?:cc by|creative commons (?:attribution|by)|{_CC_SITE} licenses by)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"

# Versioned licence families: family -> (category, name pattern, versions).
_FAMILIES = {
    "Apache": ("permissive", "apache(?: software)?(?: license)?", "1.1 2.0"),
    "Artistic": ("weak_copyleft", "artistic(?: license)?", "1.0 2.0"),
    "CDDL": (
        "weak_copyleft",
        "common development and distribution license|cddl",
        "1.0 1.1",
    ),
    "EPL": ("weak_copyleft", "eclipse public license|epl", "1.0 2.0"),
    "MPL": ("weak_copyleft", "mozilla public license|mpl", "1.0 1.1 2.0"),
    "LGPL": (
        "weak_copyleft",
        f"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: lgpl)?{_PUBLISHED}",
        "2.0 2.1 3.0",
    ),
    "GPL": (
        "copyleft",
        f"(?:gnu )?(?:general public license|gpl)(?: gpl)?{_PUBLISHED}",
        "1.0 2.0 3.0",
    ),
    "AGPL": (
        "copyleft",
        f"(?:gnu )?(?:affero general public license|agpl)(?: agpl)?{_PUBLISHED}",
        "3.0",
    ),
    "GFDL": ("copyleft", "gnu free documentation license|gfdl", "1.1 1.2 1.3"),
    "EUPL": ("copyleft", "european union public license|eupl", "1.1 1.2"),
    "ODbL": ("copyleft", "open database license|odbl", "1.0"),
    **{
        f"CC-{terms}": (
            category,
            f"{name_pattern}(?! (?:{_NC}|{_SA}|{_ND})\\b)(?: license)?",
            "2.0 2.5 3.0 4.0",
        )
        for terms, category, name_pattern in (
            ("BY", "permissive", _CC),
            ("BY-SA", "copyleft", f"{_CC} {_SA}"),
            ("BY-ND", "no_derivatives", f"{_CC} {_ND}"),
            ("BY-NC", "non_commercial", f"{_CC} {_NC}"),
            ("BY-NC-SA", "non_commercial", f"{_CC} {_NC} {_SA}"),
            ("BY-NC-ND", "non_commercial", f"{_CC} {_NC} {_ND}"),
        )
    },
}


def _build_version_patterns(
    family: str, name_pattern: str, versions: str
) -> dict[str, str]:
    """Build a name pattern for each version, plus a fallback for the family without a known version."""
    number_patterns = {
        version: version.removesuffix(".0").replace(".", "[.]")
        for version in versions.split()
    }
    versioned = {
        f"{family}-{version}": f"(?>{name_pattern}) {number}"
        for version, number in number_patterns.items()
    }
    return {
        **versioned,
        family: f"(?>{name_pattern})(?! (?:{'|'.join(number_patterns.values())})(?![^ ]))",
    }


# Licence name -> (category, name pattern).
LICENSES = {
    "CC0-1.0": (
        "public_domain",
        f"(?:cc0|creative commons zero|{_CC_SITE} publicdomain zero)(?: 1)?",
    ),
    "Unlicense": ("public_domain", "unlicense"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1"),
    "BSD": ("permissive", "bsd(?! [0-9])"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "BSD-4-Clause": ("permissive", "bsd 4 clause|(?:4 clause|original) bsd"),
    **{
        name: (category, version_pattern)
        for family, (category, name_pattern, versions) in _FAMILIES.items()
        for name, version_pattern in _build_version_patterns(
            family, name_pattern, versions
        ).items()
    },
}

# These names have other meanings, so they only match next to the word "license" or "licensed".
_AMBIGUOUS_NAMES = ("MIT", "ISC", "Zlib", "BSD", "Apache", "Artistic", "EPL", "MPL")

_LICENSED = "(?:licensed|licenses this file to you) under"
_LICENSING = f"{_LICENSED}|^license"
_OFFERING = "(?:released|distributed|available|provided|published|modify (?:it|this document)) under"
_BINDING = "subject to|governed by"
_DEDICATING = "(?:dedicated to|released into|placed in(?:to)?) the public domain"
_TERMS_OF = "(?: the terms(?: and conditions)? of)?+(?: either(?: of)?| both)?+"
_ARTICLE = "(?: (?:the|an?)\\b)?+"
_OTHER_NAME = "(?: [a-z0-9.]+){1,10}?"
_ANY_NAME = "|".join(name_pattern for _, name_pattern in LICENSES.values())


def _build_grant_pattern(name: str, name_pattern: str) -> str:
    """Build a regex for a grant: a verb and the name (optionally after another licence), "<name> licensed" or a URL."""
    mention = f"{_TERMS_OF}(?:{_OTHER_NAME} (?:or|and))?{_ARTICLE} (?:{name_pattern})"
    guard = (
        f"(?:(?<=license)|(?=(?: style| (?:or|and){_OTHER_NAME})? licenses?\\b))"
        if name in _AMBIGUOUS_NAMES
        else ""
    )
    adjective_form = f"(?:^|(?:is|are) (?:also |now )?)(?:{name_pattern}) licensed"
    url_form = (
        f"|^(?:[^¬]* )?(?={_CC_SITE})(?:{name_pattern})"
        if _CC_SITE in name_pattern
        else ""
    )
    return f"(?:{_LICENSING}){mention}|(?:{_OFFERING}|{_BINDING}){mention}{guard}|{adjective_form}{url_form}"


# The scope of a negation extends to the end of its clause or to the next finite verb.
_FINITE_VERBS = "is|are|was|were|remains?|may|can|must|shall|will"
_CONTRAST = "but|however|although|though|while|whereas|instead|now"
_NEGATING = "not(?! only| otherwise| limited)|never|cannot|[a-z]+n t|no longer|neither|nor|formerly|previously"
_NO_SUBJECT = "no|none|nothing|neither|nor"
_NEGATED_SUBJECT = f"(?:{_NO_SUBJECT})(?: (?!(?:{_NO_SUBJECT}|{_FINITE_VERBS}|{_CONTRAST}|and)\\b)[^ ]++)*+"
_NEGATION = f"{_NEGATING}|{_NEGATED_SUBJECT} (?:{_FINITE_VERBS})"
_GRANTING = f"licensed|{_OFFERING}|{_BINDING}|{_DEDICATING}"
_SCOPE = f"(?: (?!(?:{_GRANTING}|{_NEGATING}|{_FINITE_VERBS}|{_CONTRAST})\\b)[^ ]++)*+"

# Conditions, questions and promises do not count as grants either.
_CONDITION = f"(?:if|whether)(?: (?!(?:{_FINITE_VERBS}|not?|otherwise)\\b)[^ ]++){{1,3}} (?:{_FINITE_VERBS})"
_QUESTION = f"^ ?(?:why )?(?:{_FINITE_VERBS}|could|would|should) (?:this|that|these|it|the|your)\\b"
_PROMISE = "(?:will|would|might|could|should|going to)(?: [a-z]+)? be(?: made)?"
_NON_ASSERTION = f"(?:{_NEGATION}|{_CONDITION}|{_QUESTION}){_SCOPE}|{_PROMISE}"

# (pattern, replacement) pairs, applied in order to normalise a lower-case sentence.
NORMALISATIONS = (
    ("licence", "license"),
    ("©", " copyright "),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"(?<=gpl)v?(?=[0-9])", " "),
    (r"\b(?:version|ver|v) ?(?=[0-9])|(?<=[0-9])\.0\b", ""),
    (f"(?<![^ ])({_NON_ASSERTION}) (?=(?:{_GRANTING})\\b)", "$1 ¬"),
)

# Licence family -> id of the sentence that closely follows the title in its full text.
_OPENINGS = {
    **dict.fromkeys(["GPL", "LGPL", "AGPL", "GFDL"], "gnu verbatim"),
    **dict.fromkeys(["MPL", "CDDL"], "mozilla definitions"),
    "EPL": "eclipse agreement",
    "Apache": "apache terms",
    "Artistic": "artistic intent",
    "CC0": "no law firm",
}
_TITLED = {
    name: _OPENINGS[family]
    for name in LICENSES
    if (family := name.partition("-")[0]) in _OPENINGS
}
_AFTER_TITLE = (
    "(?: universal)?(?:(?: [0-9]+)? [a-z]+ [12][0-9]{3}|$| (?=copyright|http)[a-z]+)"
)

UNKNOWN_TERMS = "adds unknown terms"
SPDX_TAG = "spdx license tag"

# Words that refer to a licence named elsewhere in the text.
_REFERENCE_WORDS = "the|this|that|of|in|an?|same|following|secondary"
_UNKNOWN_NAME = f"{_ARTICLE}(?: (?!(?:{_REFERENCE_WORDS}|license|{_ANY_NAME})\\b)[a-z0-9.]+){{1,5}}? license"

_FORBIDDEN = "(?: [a-z]+){0,8}? (?:is|are) (?:strictly |expressly )?(?:prohibited|forbidden|not (?:permitted|allowed))"
_NOT_TO_USE = "(?:(?:may|must|shall|do) not|cannot) (?:be used|use(?: [a-z]+){1,4}?)"
_MODELS = "(?:ai|artificial intelligence|machine learning|models?|llms?)"
_TRAINING = f"(?:(?:to train|for (?:the )?training)(?: [a-z]+){{0,4}}? {_MODELS}|for(?: {_MODELS})+ training)"

# Sentence id -> pattern, covering grants by name, licence titles and distinctive clauses of common licence texts.
SENTENCE_PATTERNS = {
    **{
        f"grants {name}": _build_grant_pattern(name, name_pattern)
        for name, (_, name_pattern) in LICENSES.items()
    },
    **{
        f"titled {name}": f"^(?:the )?(?:{LICENSES[name][1]}){_AFTER_TITLE}"
        for name in _TITLED
    },
    "denies a grant": f"¬(?:licensed|(?:{_OFFERING}|{_BINDING}){_OTHER_NAME} license)",
    UNKNOWN_TERMS: f"(?:{_LICENSING}|{_OFFERING}){_TERMS_OF}"
    f"(?:{_UNKNOWN_NAME} and{_ARTICLE} (?:{_ANY_NAME})|{_ARTICLE} (?:{_ANY_NAME})(?: license)? and{_UNKNOWN_NAME})"
    f"|(?:{_LICENSED}|{_OFFERING}){_TERMS_OF}{_UNKNOWN_NAME}(?!(?: [0-9.]+)? or\\b)",
    SPDX_TAG: SPDX_TAG,
    "any later version": "or (?:at your option )?(?:any )?later",
    "copyright": "copyright (?:c |copyright )?[12][0-9]{3}",
    "rights reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados",
    "no reproduction": "no part of this (?:[a-z]+ ){1,3}may be reproduced",
    "non-commercial": "non ?commercial (?:use|purposes) only|not (?:be used )?for commercial (?:use|purposes)"
    f"|commons clause|(?<!non )commercial use{_FORBIDDEN}|{_NOT_TO_USE} (?:commercially|for commercial)",
    "limited purpose": "for (?:research|academic|educational|evaluation|internal|personal) (?:use|purposes) only",
    "no training": f"{_NOT_TO_USE} {_TRAINING}|{_TRAINING}{_FORBIDDEN}",
    "no redistribution": f"(?:(?:re)?distribution|copying|reproduction){_FORBIDDEN}"
    "|(?:may|must|do) not (?:be redistributed|redistribute)|proprietary and confidential|confidential and proprietary",
    "dedication": f"(?:is|are|been) (?:hereby )?{_DEDICATING}",
    "mit permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit notice": "copyright notice and this permission notice (?:[a-z]+ ){0,4}shall be included in all copies",
    "isc permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with",
    "zlib permission": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib origin": "the origin of this software must not be misrepresented",
    "bsd permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd endorsement": "used to endorse or promote products derived from this software without specific prior written",
    "apache compliance": "you may not use this file except in compliance with the license",
    "apache copy": "you may obtain a copy of the license at https? www apache org licenses license 2",
    "apache terms": "terms and conditions for use reproduction and distribution",
    "artistic intent": "conditions under which a package may be copied|under which a given free software package",
    "eclipse agreement": "the accompanying program is provided under the terms of this eclipse public license",
    "mozilla definitions": "commercial use means distribution|contributor means each (?:individual|entity)",
    "gnu verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "gnu copy": "you should have received a copy of the gnu|see the gnu (?:[a-z]+ )?general public license",
    "no law firm": "creative commons corporation is not a law firm",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "no warranty": "(?:provided|distributed) (?:[a-z]+ ){0,8}as is|without any warranty",
    "no liability": "in no event (?:shall|will) (?:[a-z]+ ){1,10}liable",
}

# Sentences that may appear between those of a rule, and the maximum number allowed in a row.
NEUTRAL_SENTENCES = ("copyright", "no warranty", "no liability", "gnu verbatim")
MAX_GAP = 2

# Rules are applied in order and consume the sentences they match, so longer variants must precede shorter ones.
RULES = (
    (
        "BSD-4-Clause",
        (
            "bsd permission",
            "bsd source",
            "bsd binary",
            "bsd advertising",
            "bsd endorsement",
        ),
    ),
    ("BSD-3-Clause", ("bsd permission", "bsd source", "bsd binary", "bsd endorsement")),
    ("BSD-2-Clause", ("bsd permission", "bsd source", "bsd binary")),
    ("MIT", ("mit permission", "mit notice")),
    ("ISC", ("isc permission",)),
    ("Zlib", ("zlib permission", "zlib origin")),
    ("Apache-2.0", ("apache compliance", "apache copy")),
    ("Unlicense", ("unencumbered",)),
    *((name, (f"titled {name}", opening)) for name, opening in _TITLED.items()),
    *(
        (name + OR_LATER, (f"grants {name}", "any later version"))
        for name, opening in _TITLED.items()
        if opening == "gnu verbatim" and "-" in name
    ),
    *((name, (f"grants {name}",)) for name in LICENSES),
    *((name, (sentence_id,)) for name, (_, sentence_id) in _STATED_TERMS.items()),
    (RESERVED, ("rights reserved",)),
    (RESERVED, ("no reproduction",)),
)

# Category of every licence name that a rule or an SPDX tag can produce.
CATEGORY_BY_LICENSE = {
    **{
        name + suffix: category
        for name, (category, _) in LICENSES.items()
        for suffix in ("", OR_LATER)
    },
    **{name: category for name, (category, _) in _STATED_TERMS.items()},
    RESERVED: "reserved",
}

# Prefilter keywords: every known sentence contains one when lowercased. Sentences and texts without any are skipped.
LEGAL_WORDS = """licen copyright © under subject governed permi distribut warranty liable advertising misrepresented
    unencumbered reserv réserv vorbehalten reproduc commercial commons contributor cc0 train copying confidential
    domain research academic educational evaluation internal personal""".split()
