"""Tests for license detection, using synthetic paraphrases the classifier was not trained on."""

import pytest

from dockpulse.llm import queries
from dockpulse.llm.licenses import LicenseModel, scan_licenses, train_license_model
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    with_clashing_columns,
)

LICENSE_PARAPHRASES = {
    "The code is available under the MIT licence.": "MIT",
    "Made available under the Apache License, Version 1.1; see the web site.": "Apache",
    "This library is distributed under the BSD 2-Clause License.": "BSD",
    "Distributed under the terms of the GNU General\nPublic License, version 2.": "GPL",
    "It is covered by the GNU Lesser General Public License.": "LGPL",
    "The server comes under the GNU Affero General Public License v3.": "AGPL",
    "These files are subject to the Mozilla Public License 1.1.": "MPL",
    "Photos are licensed under CC BY 3.0.": "CC-BY",
    "Text is available under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 3.0 International License.": (
        "CC-BY-NC"
    ),
    "This image has been dedicated to the public domain.": "public-domain",
    "(c) 1999 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Licensed under the Moonbeam Community License, version 7.": "unknown",
    "The public library is open to all, and seats can be reserved.": None,
    "Wir gehen mit dem General in die Stadt.": None,
    "The Apache lived under the open sky.": None,
}


@pytest.fixture(scope="module")
def model(spark, small_tables) -> LicenseModel:
    return train_license_model(queries.read_documents(spark, small_tables))


def test_classifies_paraphrases_unknown_licenses_and_hard_negatives(spark, model):
    rows = [
        (n, f"{make_text(40, n)}.\n{text}\n{make_text(9, n)}")
        for n, text in enumerate(LICENSE_PARAPHRASES)
    ]
    licenses_by_id = dict(
        scan_licenses(make_documents_df(spark, rows), model)
        .select("doc_id", "license")
        .collect()
    )
    assert {
        text: licenses_by_id[n] for n, text in enumerate(LICENSE_PARAPHRASES)
    } == LICENSE_PARAPHRASES


def test_findings_report_notice_byte_offsets_in_long_text(spark, model):
    notices = ["Licensed under the MIT License.\n", "All rights reserved."]
    text = f"é.\n{notices[0]}{make_text(200_000, 1)}.\r\n{notices[1]}"
    row = scan_licenses(make_documents_df(spark, [(1, text)]), model).first()
    assert row.n_paragraphs == 4
    assert [
        text.encode()[finding.start : finding.end].decode() for finding in row.findings
    ] == notices
    assert [
        (finding.family, finding.similarity, finding.confirmed)
        for finding in row.findings
    ] == [
        ("MIT", 1.0, True),
        ("proprietary", 1.0, True),
    ]


def test_prediction_with_low_template_similarity_is_not_confirmed(spark, model):
    docs = make_documents_df(
        spark, [(1, "Permission is hereby granted, free of charge, to any person.")]
    )
    row = scan_licenses(docs, model).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ]
    assert row.license == "unknown"


def test_handles_edge_case_rows_and_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    model = train_license_model(empty_df)
    assert scan_licenses(empty_df, model).collect() == []
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(0), *[(None, "MIT License")] * 2]
        )
    )
    result = scan_licenses(docs, train_license_model(docs)).select("doc_id", "license")
    assert to_multiset(result) == to_multiset(
        [*((n, None) for n, _ in make_edge_case_rows(0)), *[(None, "MIT")] * 2]
    )


def test_query_detects_licenses_in_sample_corpus(spark, medium_tables):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(family for family, phrase in phrases.items() if phrase in text),
        )
        for doc_id, text in read_table_rows(spark, medium_tables)
    ]
    assert sum(bool(families) for _, families in expected) > 20
    result = queries.document_licenses(spark, medium_tables)
    assert to_multiset(result.select("doc_id", "families")) == to_multiset(expected)
