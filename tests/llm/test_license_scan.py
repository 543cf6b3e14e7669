import random
import textwrap

import regex

from ratingsnap.llm import license_catalog
from ratingsnap.llm.license_scan import SENTENCE_END, find_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text, sort_rows
from tests.support.compare import run_sql, sorted_rows

# BSD license clauses, with a fictional copyright holder.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Nobody, Inc. All rights reserved."
BSD_PERMISSION_CLAUSE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display this."
BSD_ENDORSEMENT_CLAUSE = (
    "4. Neither the name of Nobody nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
    "later version. You should have received a copy of the GNU General Public License."
)
MIT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n\n"
    "The above copyright notice and this permission notice shall be included in all copies."
)
GNU_TITLE = (
    "    GNU {} LICENSE\n    Version {}\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n Everyone is permitted "
    "to copy and distribute verbatim copies\n of this license document, but changing it is not allowed."
)
MOZILLA_TITLE = (
    "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n---------------\n\n1. Definitions.\n\n"
    '1.0.1. "Commercial Use" means distribution or otherwise making the Covered Code available. All Rights Reserved.'
)
ARTISTIC_TITLE = (
    'The "Artistic License"\n\nPreamble\n\n'
    "The intent of this document is to state the conditions under which a Package may be copied."
)
SPDX_TAG = "SPDX-License-Identifier:"
MIT_GRANT = "The examples are licensed under the MIT License."
CC_BASE_URL = "https://creativecommons.org"


def format_block_comment(*sentences: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(sentences), 50), " * ")


CASES = [
    (
        format_block_comment(
            COPYRIGHT_NOTICE,
            BSD_PERMISSION_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
        ),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        format_block_comment(
            COPYRIGHT_NOTICE,
            BSD_PERMISSION_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        format_block_comment(
            COPYRIGHT_NOTICE,
            BSD_PERMISSION_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ADVERTISING_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
        ),
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        format_block_comment(
            BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, BSD_PERMISSION_CLAUSE
        ),
        [],
        "unknown",
    ),
    (
        format_block_comment(GNU_HEADER.format("General", "2")),
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        format_block_comment(GNU_HEADER.format("Lesser General", "2.1")),
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (MIT_TEXT, ["MIT"], "permissive"),
    ("no stop here |\nRELEASED under the MIT Licence", ["MIT"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Released under GPLv3. Images are provided under CC0.",
        ["CC0-1.0", "GPL-3.0"],
        "copyleft",
    ),
    (COPYRIGHT_NOTICE, ["All-Rights-Reserved"], "reserved"),
    ("© 2020. Tous droits réservés.", ["All-Rights-Reserved"], "reserved"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("This file isn't licensed under the MIT License.", [], "unknown"),
    ("It is not currently licensed under the MIT License.", [], "unknown"),
    (
        "No part of this work may be copied or distributed under the MIT License.",
        [],
        "unknown",
    ),
    ("Nothing here is MIT licensed.", [], "unknown"),
    (
        "Formerly released under the MIT License, now licensed under the GPLv2.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("It is not sold, but distributed under the ISC License.", ["ISC"], "permissive"),
    ("The tool does not phone home and is licensed under MIT.", ["MIT"], "permissive"),
    (
        "No part of this book may be reproduced in any form.",
        ["All-Rights-Reserved"],
        "reserved",
    ),
    (
        "Students are subject to MIT rules on parking. The site is available under Apache 2.4.",
        [],
        "none",
    ),
    ("The offer is not available under any circumstances.", [], "none"),
    ("This project is MIT licensed.", ["MIT"], "permissive"),
    ("Available under the MIT or GPL licenses.", ["GPL", "MIT"], "copyleft"),
    ("Licensed under the AGPL.", ["AGPL"], "copyleft"),
    (
        "Licensed under the MIT License and the Made-Up Source License.",
        ["MIT"],
        "unknown",
    ),
    (
        "Licensed under the MIT License and described in the LICENSE file.",
        ["MIT"],
        "permissive",
    ),
    (
        "Licensed under the MIT License. For non-commercial use only.",
        ["MIT", "Non-Commercial"],
        "non_commercial",
    ),
    (
        f"This file is licensed under the Made-Up Source License 2.0. {MIT_GRANT}",
        ["MIT"],
        "unknown",
    ),
    (
        "Licensed under the Made-Up License 1.1 or the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        f"{MIT_GRANT} Patches are distributed under the same license.",
        ["MIT"],
        "permissive",
    ),
    (
        f"{MIT_GRANT} They are not licensed under the Made-Up License.",
        ["MIT"],
        "permissive",
    ),
    ("Is this licensed under the MIT License?", [], "unknown"),
    ("If this were licensed under the MIT License we could use it.", [], "unknown"),
    ("We hope it will soon be released under the MIT License.", [], "unknown"),
    (
        "If not stated otherwise, text is licensed under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("A photo by Nobody Jr. is licensed under CC BY 2.0.", ["CC-BY-2.0"], "permissive"),
    (
        f"{MIT_GRANT} Commercial use is not permitted.",
        ["MIT", "Non-Commercial"],
        "non_commercial",
    ),
    (
        f"{MIT_GRANT} Commercial use and redistribution are permitted.",
        ["MIT"],
        "permissive",
    ),
    (
        f"{MIT_GRANT} For research purposes only.",
        ["Limited-Purpose", "MIT"],
        "restricted",
    ),
    (
        f"{MIT_GRANT} Redistribution of the rest is prohibited.",
        ["MIT", "No-Redistribution"],
        "restricted",
    ),
    (
        f"{MIT_GRANT} They may not be used to train large language models.",
        ["MIT", "No-Model-Training"],
        "restricted",
    ),
    (
        "Any use of this site for AI training is expressly forbidden.",
        ["No-Model-Training"],
        "restricted",
    ),
    (
        format_block_comment(
            COPYRIGHT_NOTICE,
            "Copying this file, via any medium, is strictly prohibited.",
        ),
        ["No-Redistribution"],
        "restricted",
    ),
    (
        "The hall may not be used to train dogs. Smoking is prohibited. Members only.",
        [],
        "none",
    ),
    (
        "This work is hereby dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("No part of this work is dedicated to the public domain.", [], "none"),
    (
        f"See {CC_BASE_URL}/licenses/by-nc-sa/4.0/ for details.",
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    (f"<{CC_BASE_URL}/publicdomain/zero/1.0/>", ["CC0-1.0"], "public_domain"),
    (
        f"It is not licensed under CC BY ({CC_BASE_URL}/licenses/by/4.0/).",
        [],
        "unknown",
    ),
    (
        "Use of this source code is governed by a BSD-style license.",
        ["BSD"],
        "permissive",
    ),
    (
        "The holder licenses this file to you under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        GNU_TITLE.format("LESSER GENERAL PUBLIC", "3, 29 June 2007"),
        ["LGPL-3.0"],
        "weak_copyleft",
    ),
    (
        GNU_TITLE.format("LIBRARY GENERAL PUBLIC", "2, June 1991"),
        ["LGPL-2.0"],
        "weak_copyleft",
    ),
    (GNU_TITLE.format("GENERAL PUBLIC", "1, February 1989"), ["GPL-1.0"], "copyleft"),
    (
        GNU_TITLE.format("Free Documentation", "1.3, 3 November 2008"),
        ["GFDL-1.3"],
        "copyleft",
    ),
    (MOZILLA_TITLE, ["MPL-1.1"], "weak_copyleft"),
    (ARTISTIC_TITLE, ["Artistic"], "weak_copyleft"),
    ("Apache License 2.0\n\nThis essay weighs its merits.", [], "unknown"),
    (f"{SPDX_TAG} MIT AND SSPL-1.0", ["MIT"], "unknown"),
    (
        f"/* {SPDX_TAG} LicenseRef-Made-Up OR MIT */ All rights reserved.",
        ["MIT"],
        "permissive",
    ),
    (
        f"{SPDX_TAG} MIT OR ISC AND GPL-2.0-only",
        ["GPL-2.0", "ISC", "MIT"],
        "permissive",
    ),
    (
        f"{SPDX_TAG} (MIT OR ISC) AND (GPL-2.0+ OR (MPL-2.0))",
        ["GPL-2.0-or-later", "ISC", "MIT", "MPL-2.0"],
        "weak_copyleft",
    ),
    (
        f"{SPDX_TAG} GPL-2.0 WITH Linux-syscall-note\n{SPDX_TAG} MIT.",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    (f"{SPDX_TAG} Apache-2.0 WITH Commons-Clause", ["Apache-2.0"], "unknown"),
    (f"{SPDX_TAG} (MIT", ["MIT"], "unknown"),
    (f"{SPDX_TAG} MIT) OR ISC", ["ISC", "MIT"], "unknown"),
    (f"{SPDX_TAG} MIT AND\n# SSPL-1.0", ["MIT"], "unknown"),
    (
        "not " * 20_000
        + "no " * 20_000
        + "is never "
        + "ever " * 20_000
        + "licensed under MIT",
        [],
        "unknown",
    ),
    ("Licensed under the Made-Up Public License.", [], "unknown"),
    (
        "They studied at MIT, sooner or later under a tree. Das geht mit dir.",
        [],
        "none",
    ),
    (
        generate_text(random.Random(0), 200_000)
        + "\nReleased under the ISC license. " * 500,
        ["ISC"],
        "permissive",
    ),
]


def test_classifies_labelled_notices_and_edge_case_rows(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    results = find_licenses(corpus(spark, rows + EDGE_CASE_ROWS)).collect()
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)] + [
        (row[0], [], "none") for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[:3] for row in results) == sort_rows(expected)
    (first_doc_sentences,) = [row.sentences for row in results if row.doc_id == 0]
    assert first_doc_sentences == [
        "copyright",
        "rights reserved",
        "bsd permission",
        "bsd source",
        "bsd binary",
    ]


TEMPLATES = {
    name: regex.compile(f"(?<![^ ])(?:{pattern})(?![^ ])")
    for name, pattern in license_catalog.SENTENCE_PATTERNS.items()
}


def reference_match_sentences(text: str) -> list[str]:
    """Match every template against every sentence, without prefiltering for legal wording."""
    sentence_ids = []
    for sentence in regex.split(SENTENCE_END, text.lower()):
        for pattern, replacement in license_catalog.NORMALISATIONS:
            sentence = regex.sub(pattern, replacement.replace("$", "\\"), sentence)
        matches = [
            (match.start(), name)
            for name, template in TEMPLATES.items()
            if (match := template.search(sentence.strip()))
        ]
        sentence_ids += [name for _, name in sorted(matches)] or ["unknown"] * (
            "license" in sentence
        )
    return sentence_ids


def reference_match_licenses(sentence_ids: list[str]) -> list[str]:
    """Apply each license rule to the sentence IDs in order, consuming the sentences it matches."""
    unmatched, licenses = list(sentence_ids), set()
    for name, (first, *rest) in license_catalog.RULES:
        for start in range(len(unmatched)):
            pending, gap, end = list(rest), 0, start + 1
            while (
                unmatched[start] == first
                and pending
                and end < len(unmatched)
                and gap <= license_catalog.MAX_GAP
            ):
                if unmatched[end] == pending[0]:
                    pending, gap = pending[1:], 0
                else:
                    gap += (
                        1
                        if unmatched[end]
                        in ("unknown", *license_catalog.NEUTRAL_SENTENCES)
                        else len(unmatched) + 2
                    )
                end += 1
            if unmatched[start] == first and not pending:
                unmatched[start:end] = [None] * (end - start)
                licenses.add(name)
    return sorted(licenses - {license_catalog.RESERVED} or licenses)


def test_matches_reference_on_sample_data_and_shuffled_sentences(spark, sample_source):
    rng = random.Random(1)
    notices = [text for text, *_ in CASES if len(text) < 2000 and SPDX_TAG not in text]
    sentence_pool = [
        sentence for text in notices for sentence in regex.split(SENTENCE_END, text)
    ]
    texts = [
        text
        for (text,) in sorted_rows(
            run_sql(sample_source, "SELECT coalesce(text, '') FROM documents")
        )
    ]
    for _ in range(400):
        sentences = regex.split(SENTENCE_END, "\n\n".join(rng.choices(notices, k=3)))
        for _ in range(rng.randint(0, 4)):
            sentences.insert(
                rng.randrange(len(sentences)),
                rng.choice([rng.choice(sentence_pool), sentences[-1], sentences[0]]),
            )
        texts.append(
            "\n\n".join(rng.choice([sentences, rng.sample(sentences, len(sentences))]))
        )
    results = sorted(find_licenses(corpus(spark, list(enumerate(texts)))).collect())
    for row, text in zip(results, texts, strict=True):
        assert row.sentences == reference_match_sentences(
            text
        ) and row.licenses == reference_match_licenses(row.sentences), text


def test_detects_every_catalog_license_from_spdx_tag(spark):
    names = list(license_catalog.LICENSES)
    rows = [
        (doc_id, f"SPDX-License-Identifier: {name}")
        for doc_id, name in enumerate(names)
    ]
    results = find_licenses(corpus(spark, rows)).select("doc_id", "licenses").collect()
    assert dict(results) == {doc_id: [name] for doc_id, name in enumerate(names)}


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for _, sentences in license_catalog.RULES for name in sentences
    } <= set(license_catalog.SENTENCE_PATTERNS)


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(corpus(spark, [])).collect() == []
