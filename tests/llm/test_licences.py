from itertools import combinations

import pytest

from pixelmill.llm import licences
from tests.llm.corpora import collect_by_doc_id, make_documents_df

LICENCE_FAMILY_BY_LINE = {
    "All rights reserved.": "proprietary",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
}


@pytest.fixture(scope="module")
def documents(spark, sample):
    return spark.read.parquet(sample.file("documents"))


@pytest.fixture(scope="module")
def model(documents):
    return licences.fit_licence_model(documents)


def test_detects_sample_notices_without_false_positives(documents, model, texts):
    actual = {
        row.doc_id: row.licences
        for row in licences.scan_licences(documents, model).collect()
    }
    expected = {
        doc_id: sorted(
            family for line, family in LICENCE_FAMILY_BY_LINE.items() if line in text
        )
        for doc_id, text in texts.items()
    }
    assert actual == expected and any(expected.values())


def test_classifies_unseen_wordings(spark, model):
    cases = {
        "Copyright (c) 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
        "# This library is released under the MIT license, see LICENSE.txt": "mit",
        "The photos are licensed under CC BY-SA 4.0 unless noted.": "cc-by-sa",
        "The data is licensed under CC BY 4.0": "cc-by",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
        "Our code is licensed under the GNU General Public License, version 2": "gpl",
        "Licensed under the Sleepy Otter License.": "unknown",
        "The Apache helicopter pilot renewed a license at MIT.": "unknown",
        "of the": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert collect_by_doc_id(
        licences.scan_licences(make_documents_df(spark, list(cases)), model), "licence"
    ) == list(cases.values())


def test_findings_include_paragraph_index_and_confirmation_requires_template_match(
    spark, model
):
    df = make_documents_df(
        spark,
        [
            "Intro.\n\nAll rights reserved.\r\nMore.\nLicensed under the Apache License, Version 3.0"
        ],
    )
    (findings,) = collect_by_doc_id(
        licences.scan_licences(df, model, min_similarity=0.9), "findings"
    )
    assert [
        (finding.paragraph, finding.family, finding.confirmed) for finding in findings
    ] == [
        (1, "proprietary", True),
        (3, "apache", False),
    ]
    assert all(0.5 < finding.probability <= 1 for finding in findings)


def test_wrapped_notices_match_across_line_breaks_but_not_blank_lines(spark, model):
    cases = {
        "Licensed under the Apache\nLicense, Version 2.0.": [(0, "apache")],
        "Intro.\n \nMore.\r\n# Released under the\r\n# MIT License.": [(3, "mit")],
        "Intro.\n\nAll\nrights\nreserved.\nReleased under the MIT License.": [
            (1, "proprietary"),
            (4, "mit"),
        ],
        "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": [
            (0, "cc-by-sa")
        ],
        "Licensed under the Apache\n\nLicense, Version 2.0.": [],
        "Licensed under the Apache\r\n \r\nLicense, Version 2.0.": [],
    }
    findings_per_doc = collect_by_doc_id(
        licences.scan_licences(make_documents_df(spark, list(cases)), model), "findings"
    )
    assert [
        [
            (finding.paragraph, finding.family)
            for finding in findings
            if finding.confirmed
        ]
        for findings in findings_per_doc
    ] == list(cases.values())


def test_detects_two_notices_on_one_line_without_matching_related_families(
    spark, model
):
    family_by_notice = LICENCE_FAMILY_BY_LINE | {
        "Licensed under CC BY-SA 4.0.": "cc-by-sa"
    }
    cases = {
        " ".join(pair): sorted(map(family_by_notice.get, pair))
        for pair in combinations(family_by_notice, 2)
    }
    assert collect_by_doc_id(
        licences.scan_licences(make_documents_df(spark, list(cases)), model), "licences"
    ) == list(cases.values())
