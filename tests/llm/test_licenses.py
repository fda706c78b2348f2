import textwrap

import pytest

from marginmill.llm.license_rules import SENTENCE_PATTERNS, Rule
from marginmill.llm.licenses import scan_licenses
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_passed_through,
    collect_sorted_by_key,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

# Shortened sentences from the MIT and BSD licenses; the copyright holder is fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Corp. All rights reserved. "
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED. '
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted if: "
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright notice. "
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
BSD_NO_ENDORSEMENT = (
    "3. No name may be used to endorse or promote products derived from this software "
    "without specific prior written permission. "
)
BSD_2 = BSD_GRANT + BSD_SOURCE + BSD_BINARY

NOTICES = {
    "Released under the MIT License.": "MIT permissive",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0 permissive",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0 copyleft",
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
    "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": (
        "LGPL-2.1-or-later weak_copyleft"
    ),
    "Distributed under the AGPLv3+.": "AGPL-3.0-or-later copyleft",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0 weak_copyleft",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause permissive",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0 non_commercial",
    "Text is available under the Creative Commons Attribution-ShareAlike Licence 3.0.": "CC-BY-SA-3.0 copyleft",
    "See https://creativecommons.org/licenses/by-nd/2.5/ for more.": "CC-BY-ND-2.5 no_derivatives",
    # The photo credit is fictional.
    "Photo: Jane Doe, CC BY-NC 4.0.": "CC-BY-NC-4.0 non_commercial",
    "Source: Wikipedia, CC-BY-SA 3.0.": "CC-BY-SA-3.0 copyleft",
    "This file is governed by the GPL v3.": "GPL-3.0 copyleft",
    "(c) 2021 Example Corp. All rights reserved. " + BSD_2: "BSD-2-Clause permissive",
    "Released under CC0.": "CC0-1.0 public_domain",
    "Licensed under the Example Corp Terms.": "unknown unknown",
    "All rights reserved.": "all-rights-reserved proprietary",
    COPYRIGHT_NOTICE: "all-rights-reserved proprietary",
    COPYRIGHT_NOTICE + MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER: "MIT permissive",
    MIT_GRANT + MIT_DISCLAIMER: "MIT-0 permissive",
    COPYRIGHT_NOTICE + BSD_2: "BSD-2-Clause permissive",
    COPYRIGHT_NOTICE + BSD_2 + BSD_NO_ENDORSEMENT: "BSD-3-Clause permissive",
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: "unknown unknown",
    "This is not licensed under the MIT License.": "None none",
    "She studied under a poet at Harvard or MIT, and has a driving licence.": "None none",
    "Ask a Harvard or an MIT professor.": "None none",
    "Use it on these terms or an MIT-style licence.": "MIT permissive",
    "The Apache came under attack; he was right to cc by mail.": "None none",
}


def as_comment(notice):
    return textwrap.fill(
        notice.upper(),
        30,
        initial_indent=" * ",
        subsequent_indent=" * ",
        break_long_words=False,
    )


@pytest.mark.parametrize(
    "setting",
    [str, as_comment, lambda notice: f"{prose(1, 20_000)}.\n{notice}\n{prose(2)}"],
)
def test_detects_standalone_wrapped_and_embedded_notices(spark, setting):
    scanned_df = scan_licenses(documents(spark, map(setting, NOTICES))).drop("text")
    assert (
        dict(
            zip(
                NOTICES,
                (
                    f"{row.license} {row.category}"
                    for row in collect_sorted_by_key(scanned_df)
                ),
            )
        )
        == NOTICES
    )
    assert_native_plan(scanned_df)


def test_lists_all_licenses_in_order_and_selects_most_restrictive(spark):
    texts = [
        "Licensed under the MIT license or the Apache License 2.0. Released under the MIT License.",
        "Released under the MIT License. Pictures: licensed under CC BY-NC 4.0.",
    ]
    rows = collect_sorted_by_key(scan_licenses(documents(spark, texts)))
    assert [(row.license, row.licenses, row.sentence_ids) for row in rows] == [
        ("Apache-2.0", ["MIT", "Apache-2.0"], ["Mit", "Apache-2.0", "Mit"]),
        ("CC-BY-NC-4.0", ["MIT", "CC-BY-NC-4.0"], ["Mit", "CcByNc-4.0"]),
    ]


def test_keyword_prefilter_keeps_all_known_sentences(spark):
    grant_prefixes = [
        "",
        "Or ",
        "Or the terms of ",
        "Governed by the ",
        "Subject to ",
        "Offered under ",
        "Licence: ",
    ]
    license_names = (
        "AGPLv3, Affero General Public, LGPL, Lesser General Public, GPLv2+, GNU General Public, MPL-2.0, "
        "Mozilla Public, EPL 2.0, Eclipse Public, Apache 2.0, MIT, ISC, new BSD, BSD-2-Clause, BSD license, "
        "CC BY-NC-ND, CC_BY_NC_SA, CC Attribution-NonCommercial, CC-BY-ND, CreativeCommons BY-SA, CC\nBY 4.0, CC0, "
        "CC Zero, Unlicense"
    ).split(", ")
    other_sentences = [
        *(MIT_GRANT, MIT_CONDITION, MIT_DISCLAIMER, BSD_GRANT, BSD_SOURCE, BSD_BINARY),
        *(
            "Placed in the public domain",
            "(C) 2021",
            "© 2021",
            "All rights reserved",
            "Licenced under other terms",
        ),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "The software is provided as is and the author disclaims all warranties",
        "All advertising materials mentioning features or use of this software must display",
        "No name may be used to endorse or promote products derived from this software without specific prior consent",
        "As is and any express or implied warranties",
        "In no event shall anyone be liable for any damage",
    ]
    docs_df = documents(
        spark,
        [
            *(prefix + name for prefix in grant_prefixes for name in license_names),
            *other_sentences,
        ],
    )
    unfiltered_rows = collect_sorted_by_key(scan_licenses(docs_df, legal_words=[""]))
    assert {
        sentence_id.split("-")[0]
        for row in unfiltered_rows
        for sentence_id in row.sentence_ids
    } == set(SENTENCE_PATTERNS)
    assert collect_sorted_by_key(scan_licenses(docs_df)) == unfiltered_rows


def test_custom_patterns_bypass_default_keyword_prefilter(spark):
    docs_df = documents(spark, ["Share freely!", None])
    rules = [Rule("Kind", "permissive", "Share")]
    assert [
        row.licenses
        for row in collect_sorted_by_key(
            scan_licenses(docs_df, {"Share": "share freely"}, rules)
        )
    ] == [["Kind"], []]


def test_supports_custom_patterns_and_rules(spark):
    patterns = {"Share": "share freely", "Thank": "say thanks"}
    rules = [Rule("Kind", "permissive", "Share Thank")]
    docs_df = documents(
        spark, ["Share freely! Say thanks.", "Say thanks. Share freely!"]
    )
    assert [
        row.license
        for row in collect_sorted_by_key(
            scan_licenses(docs_df, patterns, rules, ["share", "thank"])
        )
    ] == ["Kind", None]


@pytest.mark.parametrize(
    "rows",
    [[], [(key, text, None, None) for key in (None, 1, 1) for text in EDGE_CASE_TEXTS]],
)
def test_handles_empty_input_nulls_duplicates_and_conflicting_columns(spark, rows):
    input_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "license")
    scanned_df = scan_licenses(input_df)
    assert_passed_through(scanned_df, input_df, "license")
    assert all(row[-4:] == (None, "none", [], []) for row in scanned_df.collect())
