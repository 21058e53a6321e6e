"""Tests for detecting license notices embedded in synthetic text."""

import numpy as np
import pytest

from hazemill.llm import licenses
from hazemill.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpora import documents, edge_case_rows, generate_text


def scan_texts(spark, texts):
    matches_by_id = dict(
        licenses.scan_licenses(documents(spark, list(enumerate(texts)))).collect()
    )
    return [matches_by_id[doc_id] for doc_id in range(len(texts))]


def test_identifies_each_template_uniquely_with_exact_span(spark):
    texts = [
        f"é\U0001f600 {generate_text(1, 30)}\n{t.text}\n{generate_text(2, 30)}"
        for t in TEMPLATES
    ]
    for template, text, (match,) in zip(TEMPLATES, texts, scan_texts(spark, texts)):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert text[match.start : match.end] == template.text.rstrip(".")


def test_aligns_edited_and_reformatted_text(spark):
    words = (
        max((t.text for t in TEMPLATES if t.license == "MIT"), key=len).upper().split()
    )
    edited = [
        *words[:20],
        "and",
        "anyone",
        "else",
        *words[20:40],
        "changed",
        *words[43:],
    ]
    (match,) = scan_texts(
        spark, [generate_text(3, 50_000) + "\n// " + "\n// ".join(edited)]
    )[0]
    assert match.license == "MIT"
    assert words[40:43] == ["DISTRIBUTE,", "SUBLICENSE,", "AND/OR"]
    assert match.coverage == pytest.approx(1 - 4 / (len(words) + 1))


def test_finds_repeated_notices_and_ignores_near_misses(spark):
    texts = [
        "All rights reserved. " * 3 + "Released under the “MIT” License",
        "Released under the Zlib License",
        "all rights",
        "reserved",
    ]
    assert [len(matches) for matches in scan_texts(spark, texts)] == [4, 0, 0, 0]


def test_identifies_standard_headers_and_spdx_tags(spark):
    # The notices use the published license wording; the copyright holder is fictional.
    format_gnu = (
        "This {} is free software; you can redistribute it and/or modify it\n# under the terms of "
        "the GNU {} Public License as published by\n# the Free Software Foundation; either version "
        "{} of the License, or (at your option) any later version."
    ).format
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:\n * Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.\n * Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution."
    )
    bsd_third_clause = (
        "\n * Neither the name of Example Ltd. nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    )
    format_cc = (
        "This work is licensed under a Creative Commons Attribution{} License.".format
    )
    notices = {
        format_gnu("program", "Affero General", 3): ["AGPL-3.0"],
        format_gnu("program", "Lesser General", 3): ["LGPL-3.0"],
        format_gnu("library", "Lesser General", 2.1): ["LGPL-2.1"],
        format_gnu("library", "General", 2): ["GPL-2.0"],
        bsd: ["BSD-2-Clause"],
        bsd + bsd_third_clause: ["BSD-3-Clause"],
        format_cc(" 4.0 International"): ["CC-BY-4.0"],
        format_cc("-Share Alike 3.0 Unported"): ["CC-BY-SA-3.0"],
        format_cc("-NonCommercial-NoDerivatives 4.0 International"): [
            "CC-BY-NC-ND-4.0"
        ],
        "<!-- SPDX-License-Identifier: MIT-0-->": ["MIT-0"],
        "// SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR Zlib": [
            "GPL-2.0+",
            "Zlib",
        ],
    }
    texts = [
        f"é {generate_text(1, 30)}\n{notice}\n{generate_text(2, 30)}"
        for notice in notices
    ]
    actual = scan_texts(spark, texts)
    assert [[match.license for match in matches] for matches in actual] == list(
        notices.values()
    )
    spans = [texts[-1][match.start : match.end] for match in actual[-1]]
    assert spans == ["SPDX-License-Identifier: (GPL-2.0+", "Zlib"]


def test_winnowing_keeps_minimum_hash_per_window():
    data = np.random.default_rng(0).integers(97, 123, 300, dtype=np.uint8)
    min_hashes = {
        licenses.winnow(data[start : start + 15].copy())[0].item()
        for start in range(286)
    }
    assert set(licenses.winnow(data)[0].tolist()) == min_hashes
    assert len(min_hashes) < 100


def test_alignment_stays_within_band():
    assert len(licenses.align("abcdefgh", "abcdXYefgh", diagonal=0, band=2)) == 8
    assert len(licenses.align("abcdefgh", "abcdXYefgh", diagonal=0, band=1)) == 4


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], edge_case_rows()], ids=["none", "null", "odd"]
)
def test_rows_without_notices_have_no_matches(spark, rows):
    actual = licenses.scan_licenses(documents(spark, rows)).collect()
    assert [row.matches for row in actual] == [[]] * len(rows)


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="too short"):
        licenses.scan_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT")])
