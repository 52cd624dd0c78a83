import re

import pyarrow.parquet as pq
import pytest

from starloom.llm.license_rules import RULES, Rule
from starloom.llm.licenses import LicenseScanner, scan_licenses
from starloom.llm.queries import license_report
from tests.llm.prose import (
    add_conflicting_columns,
    collect_column,
    documents,
    generate_text,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice. 2. Redistributions in binary form must reproduce it in the
materials provided with the distribution."""


def labels(text: str, rules=RULES) -> list[str]:
    return [
        detection.label for detection in LicenseScanner(rules).scan(text).detections
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("Creative Commons Attribution-NonCommercial 4.0", ["cc-by-nc"]),
        ("https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa"]),
        ("under the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License", ["agpl"]),
        (
            "the GNU General Public License as published by the Free Software Foundation; either "
            "version 2 of the License, or (at your option) any later version",
            ["gpl-2.0-or-later"],
        ),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("Dual: the MIT License or GPLv2.", ["mit", "gpl-2.0"]),
        (f"{BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED", ["bsd-2-clause"]),
        (
            f"{BSD_CONDITIONS} 3. No name may be used to endorse or promote it.",
            ["bsd-3-clause"],
        ),
        ("Copyright (c) 2020 Ann. All Rights Reserved.", ["copyright", "reserved"]),
        ("Tous droits réservés.", ["reserved"]),
        ("Er kam mit dem General, by the Apache trail; acc bye.", []),
    ],
)
def test_detects_most_specific_license(text, expected):
    assert labels(text) == expected


def test_priority_overrides_length_and_equal_priority_matches_can_overlap():
    rules = [
        Rule("high", "c", "c", 2, 1.0),
        Rule("long", "a", "a b c", 1, 0.5),
        Rule("left", "x", "x y", 1, 0.5),
        Rule("inner", "y", "y", 1, 0.5),
        Rule("right", "z", "y z", 1, 0.5),
        Rule("later twin", "z", "y z", 1, 0.5),
    ]
    assert labels("a b c x y z", rules) == ["high", "left", "right"]


def test_skips_rule_when_keyword_is_absent():
    assert labels("a b", [Rule("gated", "key", "a b", 1, 1.0)]) == []


def test_every_rule_pattern_compiles_and_contains_its_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        assert re.compile(rule.pattern).groups == 0
        assert re.search(rf"(?<!\w){rule.keyword}(?!\w)", rule.pattern), rule


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "!?",
        "CC_BY cc-by",
        "CC_BY cc-by",
        "écc by",
        f"{generate_text(300_000, 1)} cc by",
    ]
    df = add_conflicting_columns(documents(spark, texts))
    scans = collect_column(df, scan_licenses("text"))
    assert [scan.n_words for scan in scans] == [0, 0, 0, 4, 4, 2, 300_002]
    starts = [[marker.start for marker in scan.markers] for scan in scans]
    assert starts == [[], [], [], [0, 2], [0, 2], [], [300_000]]
    assert collect_column(df.limit(0), scan_licenses("text")) == []


def test_report_includes_every_marker_phrase_occurrence(spark, medium_data):
    report = {row.doc_id: row for row in license_report(spark, medium_data).collect()}
    for document in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        lowered = document["text"].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        markers = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        row, marker_labels = report[document["doc_id"]], sorted(set(markers.values()))
        offset_bounds = min(markers, default=None), max(markers, default=None)
        assert row[1:6] == (
            len(words),
            len(markers),
            *offset_bounds,
            ",".join(marker_labels),
        )
        assert set(marker_labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in report.values()
    }
