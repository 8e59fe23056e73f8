"""Tests for license detection. The notices are synthetic and do not license anything."""

import re
from random import Random

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st
from reelbook.llm.license_rules import RULES, Rule
from reelbook.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df
from tests.support import rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General\n * Public License for details.": ["lgpl"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0+"],
    "Text: CC BY-NC-SA 4.0. Images: CC-BY.": ["cc-by", "cc-by-nc-sa-4.0"],
    "<a href='https://creativecommons.org/licenses/by-nc-nd/4.0/'>": ["cc-by-nc-nd"],
    "Copyright (c) 2001 Nobody. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "Er kommt mit dem Zug, submit licenses, an Apache helicopter, 50 cc bypass": [],
}


@pytest.fixture(scope="module")
def phrases():
    """Generate one matching phrase for each rule's pattern."""
    fast_settings = settings(database=None, derandomize=True, phases=[Phase.generate])
    patterns = (
        rule.pattern.replace(r"\S+", "word").replace(r"\d", "[0-9]") for rule in RULES
    )
    return [
        find(st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings)
        for pattern in patterns
    ]


def detect_licenses_reference(text, rules):
    """Apply every rule without the keyword prefilter and resolve overlaps by pairwise comparison."""
    padded_text = f" {text} "
    detections = [
        (
            padded_text[: match.start()].count(" "),
            padded_text[: match.end()].count(" "),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text)
    ]
    outermost = [
        a
        for a in detections
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b < a)
            for b in detections
        )
    ]
    return sorted(
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in outermost)
    )


def get_unsuppressed_detections(spark, texts, rules):
    scanned_rows = scan_licenses(make_documents_df(spark, *texts), rules).collect()
    return [
        [detection[:3] for detection in row.detections if not detection.suppressed]
        for row in scanned_rows
    ]


def test_assigns_most_specific_license_labels(spark):
    actual = scan_licenses(make_documents_df(spark, *NOTICES)).collect()
    assert [row.labels for row in actual] == list(NOTICES.values())
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in actual)


def test_rules_contain_their_keywords_and_prefilter_drops_no_matches(spark, phrases):
    assert len(RULES) > 200
    assert [
        rule
        for rule, phrase in zip(RULES, phrases)
        if rule.keyword not in phrase.split(" ")
    ] == []

    texts = phrases + [
        " ".join(Random(seed).choices(phrases, k=6)) for seed in range(100)
    ]
    actual = get_unsuppressed_detections(spark, texts, RULES)
    assert all(actual) and actual == [
        detect_licenses_reference(text, RULES) for text in texts
    ]


def test_overlaps_are_resolved_by_containment_and_then_by_priority(spark):
    patterns = ["a b", "b c( c)*", "c a", "a (a|b)", "b", "(b )+a", r"c \S+ \S+ b"]
    rules = [Rule(pattern, pattern.strip("(")[0], pattern, 0.5) for pattern in patterns]
    texts = [
        " ".join(Random(seed).choices("abc", k=seed % 40 + 1)) for seed in range(200)
    ]
    assert get_unsuppressed_detections(spark, texts, rules) == [
        detect_licenses_reference(text, rules) for text in texts
    ]


def test_scans_text_with_many_notices_without_truncation(spark):
    scanned_df = scan_licenses(
        make_documents_df(spark, "CC BY-SA, " * 30_000 + "GPLv3")
    )
    assert rows(scanned_df.selectExpr("size(detections)", "labels")) == [
        (60_001, ["cc-by-sa", "gpl-3.0"])
    ]
