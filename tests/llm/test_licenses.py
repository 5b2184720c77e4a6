"""Test license detection on known notices, and prefiltering and suppression against brute force."""

import random
import re

from faultlake.llm import queries
from faultlake.llm.licenses import LicenseRule, scan_licenses, load_standard_rules
from faultlake.llm.statements import BASE_LICENSES_SQL
from tests.llm.support import (
    assert_leading_columns_match_sql,
    make_edge_case_documents,
    make_documents_df,
    write_tables,
)
from tests.support import get_physical_plan

LICENSES_BY_NOTICE = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
    "the GNU Lesser General Public Licence, v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "See https://creativecommons.org/licenses/by-sa/3.0/ for more": ["cc-by-sa"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "Tous droits réservés. Alle Rechte vorbehalten.": ["all-rights-reserved"],
    "Dual: the 3-clause BSD license or MPL 2.0": ["bsd-3-clause", "mpl-2.0"],
    "Er kam mit dem Apache und seiner license plate": [],
    "permit license, acc by, mit licenses, émit license": [],
}


def brute_force_rule_matches(text: str) -> list[tuple]:
    normalized = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rank,
        )
        for rank, rule in enumerate(RULES)
        for match in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    )
    spans = {match: set(range(match[0], match[1] + 1)) for match in matches}

    def suppresses(other, match):
        has_priority = (
            other[2] < match[2]
            and spans[other] & spans[match]
            and not spans[other] < spans[match]
        )
        return spans[other] > spans[match] or has_priority

    return [
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    ]


RULES = load_standard_rules()


def run_license_scan(spark, texts, rules=None):
    return (
        scan_licenses(make_documents_df(spark, enumerate(texts)), rules)
        .sort("doc_id")
        .collect()
    )


def generate_license_fragments(count: int) -> list[str]:
    rng = random.Random(4)
    fragments = [
        *LICENSES_BY_NOTICE,
        *" ".join(LICENSES_BY_NOTICE).split(),
        "cc",
        "by",
        "MİT",
        "\xa0",
        "😀",
        "[",
        "$1",
        "_",
    ]
    return [
        rng.choice(" -\n").join(rng.choices(fragments, k=i % 25)) for i in range(count)
    ]


def test_labels_known_license_notices(spark):
    rows = run_license_scan(spark, LICENSES_BY_NOTICE)
    assert [row.labels for row in rows] == list(LICENSES_BY_NOTICE.values())
    assert [rows[0].score, rows[2].score, rows[-1].score] == [1, 0.9, 0]


def test_prefiltering_and_suppression_match_brute_force(spark):
    texts = generate_license_fragments(150)
    for text, row in zip(texts, run_license_scan(spark, texts), strict=True):
        assert [
            (*match[:3], match.suppressed) for match in row.detections
        ] == brute_force_rule_matches(text)


def test_every_keyword_is_required_by_its_pattern():
    assert len(RULES) > 250
    for rule in RULES:
        pattern = rule.pattern.replace("licen[cs]e", "license")
        for keyword in rule.keywords:
            # Mask the keyword, then every group that requires it; no way to match should remain.
            masked = re.sub(rf"\b{keyword}\b", "!", pattern)
            while group := re.search(r"\(([^()]*)\)(\?|\{0,\d+})?", masked):
                required = not group[2] and all(
                    "!" in branch for branch in group[1].split("|")
                )
                masked = (
                    masked[: group.start()] + "!" * required + masked[group.end() :]
                )
            assert "!" in masked, (keyword, rule.pattern)


def test_span_containment_overrides_rule_priority(spark):
    patterns = {"inner": "b", "left": "a b c", "right": "c d", "apart": "e"}
    rules = [
        LicenseRule(label, (pattern[0],), pattern, 0.5)
        for label, pattern in patterns.items()
    ]
    assert [
        row.labels for row in run_license_scan(spark, ["a b c d e", "b c d"], rules)
    ] == [
        ["apart", "left"],
        ["inner", "right"],
    ]


def test_base_license_positions_match_sql(spark, sample_dir, tmp_path):
    texts = [
        None,
        "",
        "...",
        "CC BY mit license " * 20_000,
        *generate_license_fragments(300),
    ]
    edge_case_dir = write_tables(
        tmp_path, documents=make_documents_df(spark, enumerate(texts))
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_leading_columns_match_sql(
            queries.license_signatures(spark, data_dir), BASE_LICENSES_SQL, data_dir
        )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "plain", "found", "labels")
    result_df = scan_licenses(docs_df)
    assert sorted((row.n_words, row.score) for row in result_df.collect()) == [
        (n_words, 0) for n_words in [0] * 3 + [60] * 6 + [30_000]
    ]
    assert (
        "Python" not in get_physical_plan(result_df)
        and scan_licenses(docs_df.limit(0)).isEmpty()
    )
