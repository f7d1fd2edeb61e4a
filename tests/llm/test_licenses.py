"""Test license detection on hand-labelled notices. The copyright holders are fictional."""

from riskweave.llm import queries
from riskweave.llm.corpus import DOCUMENTS
from riskweave.llm.license_rules import (
    BODY_MARKER,
    CATEGORIES,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
)
from riskweave.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_dataframe
from tests.support import read_table

_ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_BSD = [
    "/* Copyright (c) 2019 Example Works. All rights reserved.\n *\n",
    " * Redistribution and use in source and binary forms, with or\n * without modification, are "
    "permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. All advertising materials mentioning features or use of this software must say so.\n",
    " * 4. Neither name may be used to endorse or promote products\n"
    " * derived from this software.\n",
    ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS". */',
]
_MIT = [
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. ",
    "The above copyright notice and this permission notice shall be included in all copies. ",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
_GPL = [
    "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n",
    "Other software is covered by the GNU Lesser General Public License instead. ",
    "This License applies. " * 5_000,
    "END OF TERMS AND CONDITIONS\n\n",
    "How to Apply These Terms to Your New Programs\n\nYou can redistribute it under the terms of "
    "the GNU General Public License, either version 2 of the License, or any later version. ",
]
_ZLIB = [
    "Permission is granted to anyone to use this software for any purpose. ",
    "1. The origin of this software must not be misrepresented. ",
    "2. Altered source versions must be plainly marked as such, and must not be misrepresented.",
]
_ONE_LINE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": _ALL_RIGHTS_RESERVED,
}
_LICENSES_BY_NOTICE = {
    **{text: [name] for text, name in _ONE_LINE_NOTICES.items()},
    "".join(_BSD): ["BSD-4-Clause"],
    "".join(_BSD[:4] + _BSD[5:]): ["BSD-3-Clause"],
    "".join(_BSD[:4] + _BSD[6:]): ["BSD-2-Clause"],
    "".join([_BSD[1], _BSD[3], _BSD[2]]): [],
    "".join(_MIT): ["MIT"],
    "".join(_MIT[::2]): ["MIT-0"],
    "".join(_GPL): ["GPL-2.0-only"],
    "".join(_GPL[:4] + _MIT): ["GPL-2.0-only", "MIT"],
    "".join(_GPL[1:2] + _GPL[4:]): ["LicenseRef-LGPL", "GPL-2.0-or-later"],
    "Mozilla Public License Version 2.0\n\n"
    + "".join(_GPL): ["MPL-2.0", "GPL-2.0-only"],
    "".join(_ZLIB): ["Zlib"],
    "".join(_ZLIB[::-1]): [],
    "You can redistribute it under the terms of the GNU General Public Licence as published by\n"
    "# the Free Software Foundation; either version 2 of the License, or (at your option) "
    "any later version.": ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public License v2.1": ["LGPL-2.1-only"],
    "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["LGPL-3.0-only"],
    "released under GPLv3": ["GPL-3.0-only"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": [
        "CC-BY-NC-SA-3.0"
    ],
    "This file is not licensed under the MIT License.": [],
    "That doesn't mean that we distribute it under the GPL.": [],
    "People like the MIT License or the Apache License 2.0.": [],
    "She lost her driving licence under Mitch.": [],
    "filler " * 30_000 + "ALL   RIGHTS\nRESERVED": [_ALL_RIGHTS_RESERVED],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def test_rules_reference_known_sentences_and_categories():
    sentence_ids = {name.removesuffix("?") for rule in RULES for name in rule.sentences}
    assert sentence_ids <= {*SENTENCE_PATTERNS, BODY_MARKER, UNKNOWN}
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_classifies_notices_by_sentence_content_and_order(spark):
    actual = (
        scan_licenses(make_dataframe(spark, documents(_LICENSES_BY_NOTICE)))
        .sort("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == list(_LICENSES_BY_NOTICE.values())
    assert all((row.license is None) == (row.licenses == []) for row in actual)


def test_selects_most_restrictive_grant_as_document_license(spark):
    text = "© 2020 Example. All rights reserved. Under the MIT License. "
    text += "No warranty. Under CC BY-NC 4.0."
    first, duplicate = scan_licenses(
        make_dataframe(spark, documents([text], doc_id=None) * 2)
    ).collect()
    assert first == duplicate
    assert first[:4] == (
        None,
        "CC-BY-NC-4.0",
        "non_commercial",
        [_ALL_RIGHTS_RESERVED, "MIT", "CC-BY-NC-4.0"],
    )
    assert first.sentence_ids[:4] == [
        "copyright",
        "rights_reserved",
        "under:MIT",
        "unknown",
    ]


def test_detects_all_sample_corpus_notices_without_false_positives(
    spark, sample_tables
):
    licenses_by_doc_id = dict(
        queries.document_licenses(spark, sample_tables)
        .select("doc_id", "licenses")
        .collect()
    )
    for row in read_table(sample_tables, DOCUMENTS).to_pylist():
        expected = {
            name for notice, name in _ONE_LINE_NOTICES.items() if notice in row["text"]
        }
        assert set(licenses_by_doc_id[row["doc_id"]]) == expected
    assert any(licenses_by_doc_id.values())
