"""The signature rules, and how their overlapping matches are resolved. The notices are made up for the tests."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimloom.llm.licenses import Rule, LicenseScanner, scan_licenses, standard_rules
from claimloom.llm.queries import BASE_PHRASES, license_findings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    with_clashing_columns,
)
from tests.support.results import collect_by_key

SCANNER = LicenseScanner(standard_rules())


def get_unsuppressed_labels(text, scanner=SCANNER):
    return [
        finding.label
        for finding in scanner.scan(text.encode())[1]
        if finding.label and not finding.suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Wir kommen mit dem Zug.", []),
        ("Please submit license plates.", []),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("the GNU Affero\n * General Public Licence", ["agpl"]),
        (
            "GNU General Public License, either version 3 of the License, or any later version",
            ["gpl-3.0-or-later"],
        ),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa-4.0"]),
        ("<a href='https://creativecommons.org/licenses/by-nd/3.0/'>", ["cc-by-nd"]),
        (
            "Dual-licensed: Apache License, Version 2.0 or GPLv3",
            ["dual-license", "apache-2.0", "gpl-3.0"],
        ),
        ("This file is not licensed under the MIT License.", []),
        (
            "Our terms are compatible with the GNU General Public License, version 2.",
            [],
        ),
        (
            "Copyright © 2031 Nobody. Tous droits réservés.",
            ["copyright", "all-rights-reserved"],
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            ["unlicense"],
        ),
    ],
)
def test_labels_license_notices(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_resolves_overlaps_by_priority_then_length_then_rule_order():
    def get_labels(*rules):
        return get_unsuppressed_labels(
            "a b c d",
            LicenseScanner(
                [
                    Rule(label, priority, ("b",), phrase)
                    for label, priority, phrase in rules
                ]
            ),
        )

    assert get_labels(("long", 1, "a b c d"), ("urgent", 2, "b")) == ["urgent"]
    assert get_labels(("inner", 1, "b c"), ("outer", 1, "a b c")) == ["outer"]
    assert get_labels(("first", 1, "a b"), ("second", 1, "a b")) == ["first"]
    assert get_labels(("left", 1, "a b"), ("right", 1, "b c")) == ["left", "right"]
    assert get_labels(
        ("top", 3, "a b"), ("beaten", 2, "b c"), ("spared", 1, "c d")
    ) == ["top", "spared"]


def test_rule_runs_only_when_keyword_is_present():
    scanner = LicenseScanner([Rule("found", 1, ("key",), "a b")])
    assert (
        get_unsuppressed_labels("a b keys", scanner),
        get_unsuppressed_labels("a b KEY", scanner),
    ) == ([], ["found"])


def test_keyword_prefilter_has_no_false_negatives():
    assert len(set(standard_rules())) == len(standard_rules()) >= 300
    for rule_index, rule in enumerate(standard_rules()):

        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.just(rule_index), st.from_regex(rule.pattern, fullmatch=True))
        def assert_rule_matches(rule_index, text):
            assert rule_index in [
                finding.rule for finding in SCANNER.scan(text.encode())[1]
            ]

        assert_rule_matches()


def summarize_base_findings(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_query_counts_all_base_phrases_in_edge_case_rows(spark, tmp_path):
    notices = [
        (20, "CC BY-NC 4.0, cc by cc_by; cc byé MIT\nLICENSE", None),
        (21, f"{LONG_TEXT} Not licensed under the Apache License.", None),
    ]
    rows = EDGE_CASE_DOCUMENTS + notices
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = license_findings(spark, str(tmp_path))
    expected = Counter(
        (doc_id, *summarize_base_findings(text)) for doc_id, text, _ in rows
    )
    assert (
        to_multiset(
            result,
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            "base_labels",
        )
        == expected
    )
    findings = {
        doc_id: row[-2:]
        for doc_id, row in collect_by_key(
            result.filter("doc_id IN (10, 20, 21)"), "doc_id"
        ).items()
    }
    assert findings == {
        10: ("", 0),
        20: ("cc-by,cc-by-nc-4.0,mit", 0.7),
        21: ("apache", 0),
    }


def test_handles_empty_input(no_docs):
    assert scan_licenses(no_docs).collect() == []
