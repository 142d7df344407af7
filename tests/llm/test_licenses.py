"""Tests for license detection. The notices here are test data; none applies to this code."""

import random
import re

import pytest

from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_matches_sql, assert_rows
from tetralens.definitions import load_sql_definition
from tetralens.llm.licenses import (
    Rule,
    LicenseScanner,
    compile_pattern,
    scan_licenses,
    standard_rules,
)
from tetralens.llm.queries import BASE_PHRASES, license_labels

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "cc by-nc-sa; elsewhere CC\nBY": "cc-by cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
    "<a href='https://creativecommons.org/licenses/by-nc-nd/2.0/'>": "cc-by-nc-nd",
    "under the GNU General Public License, version 3.": "gpl-3.0",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "the GNU Affero General Public License": "agpl",
    " * the GNU General Public License as published by\n * the Free Software Foundation; either"
    " version 2 of the License, or\n * (at your option) any later version.": "gpl-2.0-or-later",
    "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0-only",
    "# SPDX-License-Identifier: MIT-0": "mit-0",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License. Copyright (c) 2031.": "copyright mit",
    "This is not licensed under the GPL, but under the 3-clause BSD license.": "bsd-3-clause",
    "Mozilla Public License, v. 2.0. Alle Rechte vorbehalten.": "mpl-2.0 reserved",
    "Tous droits réservés.": "reserved",
    "Er kam mit uns, submit license forms, acc bye, all rights reservedly": "",
}


def unsuppressed_labels(detections):
    return sorted(
        {
            detection.label
            for detection in detections
            if detection.label and not detection.suppressed
        }
    )


@pytest.mark.parametrize("notice", NOTICES)
def test_most_specific_rule_takes_precedence(notice):
    _, (detections,) = LicenseScanner(standard_rules()).scan([notice.encode()])
    assert unsuppressed_labels(detections) == NOTICES[notice].split()


def generate_matching_text(pattern, rng):
    """Generate a random string that matches the rule pattern."""
    text = pattern.replace("<v>", rng.choice(["", "v", "version "])).replace(
        "<gap>", " x y"
    )
    text = re.sub(
        r"\[(\w+)\](\?)?", lambda match: rng.choice(match[1]), text.replace(r"\d", "1")
    )
    text = re.sub(r"([\w ])\?", lambda match: rng.choice(["", match[1]]), text)
    text = f"(?:{text})"
    while group := re.search(r"\(\?:([^()]*)\)(\?|\{1,2\})?", text):
        options = group[1].split("|") + [""] * (group[2] == "?")
        text = text[: group.start()] + rng.choice(options) + text[group.end() :]
    return text


def test_every_rule_can_match_and_keyword_prefilter_has_no_false_negatives():
    rng, rules = random.Random(0), standard_rules()
    scanner = LicenseScanner(rules)
    assert len(rules) == len({rule.pattern for rule in rules}) > 250
    for rule in rules:
        examples = [
            generate_matching_text(rule.pattern, rng).encode() for _ in range(12)
        ]
        for example, detections in zip(
            examples, scanner.scan(examples)[1], strict=True
        ):
            assert compile_pattern(rule.pattern).search(b" %b " % example), example
            assert rule.pattern in [detection.rule for detection in detections], example


@pytest.mark.parametrize(
    ("other", "standing"),
    [
        (Rule("inside", 50, "b", "b"), "first"),
        (Rule("same words, later", 50, "b", "a b c"), "first"),
        (Rule("weaker", 49, "c", "c d"), "first"),
        (Rule("equal", 50, "c", "c d"), "equal first"),
        (Rule("around", 50, "c", "a b c d"), "around"),
        (Rule("stronger", 51, "b", "b"), "stronger"),
        (Rule(None, 51, "d", "c d"), ""),
    ],
)
def test_overlaps_are_resolved_by_priority_and_containment(other, standing):
    _, (detections,) = LicenseScanner([Rule("first", 50, "a", "a b c"), other]).scan(
        [b"x A-b, c d"]
    )
    assert unsuppressed_labels(detections) == standing.split()


def test_returns_one_result_per_edge_case_row(spark):
    rows = [*edge_case_rows(), (1, "word " * 100_000 + "All rights reserved")]
    expected = [
        (
            doc_id,
            len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")),
            [],
            0.0,
        )
        for doc_id, text in rows[:-1]
    ]
    result_df = scan_licenses(documents(spark, rows)).drop("detections")
    assert_rows(result_df, [*expected, (1, 100_003, ["reserved"], 0.5)])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_base_phrases_match_sql_definition(spark, data_dir, tmp_path):
    assert set(BASE_PHRASES) <= {rule.pattern for rule in standard_rules()}
    rows = [
        *enumerate(NOTICES),
        (100, "cc cc by by CC_BY écc by all rights reserved"),
        (101, None),
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        report = license_labels(spark, input_dir)
        base_df = report.drop("labels", "score")
        assert_matches_sql(
            base_df, load_sql_definition("llm/license_phrases"), input_dir
        )
        for row in report.collect():
            assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            assert 0 <= row.score <= 1
