from holdfast.llm import reports
from holdfast.llm.license_rules import LICENSE_KINDS, RULES, SENTENCE_PATTERNS
from holdfast.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_edge_case_table,
    collect_by_id,
    prose,
    with_edge_case_texts,
)

# Public license texts with fictitious copyright holders.
BSD_OPENING = """/* Copyright (c) 2019 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software without restriction,
# subject to the following conditions:
#
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GNU = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version."""
NOTICES = {
    BSD_OPENING
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_OPENING + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_OPENING + BSD_BINARY + BSD_SOURCE: (["All-Rights-Reserved"], "proprietary"),
    MIT + MIT: (["MIT"], "permissive"),
    MIT.replace("#\n", "No permission is given for use on Sundays.\n", 1): (
        [],
        "unknown",
    ),
    GNU: (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: GPL-2.0+\nint main() {}": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Released under the AGPLv3. Also licenced under the MIT licence!": (
        ["AGPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "Text available under CC BY-SA.": (["CC-BY-SA"], "copyleft"),
    "This map is in the public domain.": (["Public-Domain"], "public_domain"),
    "This is not licensed under the GPL.": ([], "unknown"),
    "She lost her driving licence at MIT.": ([], "unknown"),
    f"{prose(1, 50_000, 9)}\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
}
SAMPLE_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_rules_use_only_known_sentences_and_kinds():
    assert all(
        rule.kind in LICENSE_KINDS and set(rule.sentences) <= set(SENTENCE_PATTERNS)
        for rule in RULES
    )


def test_matches_license_notices_by_sentence(spark):
    texts = with_edge_case_texts(NOTICES)
    actual = collect_by_id(
        scan_licenses(make_edge_case_table(spark, texts)), "licenses", "license_kind"
    )
    assert actual == {
        doc_id: NOTICES.get(text, ([], "none")) for doc_id, text in texts.items()
    }
    assert collect_by_id(scan_licenses(make_edge_case_table(spark, {}))) == {}


def test_scans_sample_corpus_without_python_udfs(spark, tiny_dir, sample_texts):
    licenses_df = reports.stated_licenses(spark, tiny_dir)
    expected = {
        doc_id: (
            " ".join(
                sorted(
                    license_id
                    for line, license_id in SAMPLE_LINES.items()
                    if line in text
                )
            ),
        )
        for doc_id, text in sample_texts.items()
    }
    assert collect_by_id(licenses_df, "licenses") == expected
    assert not any(
        keyword in licenses_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
