import random

import pytest

from feelift.llm import queries
from feelift.llm.license_templates import LicenseTemplate
from feelift.llm.licenses import LicenseScan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    reference_words,
    prose,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_phrase_summary(doc_id, text):
    words = reference_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_filtered_block_matches_equal_brute_force(spark):
    rng = random.Random(3)
    templates = [
        LicenseTemplate(
            f"t{template_id}",
            prose(template_id, length, 90),
            rng.choice([0.5, 0.7, 0.8, 1.0]),
        )
        for template_id, length in enumerate([1, 3, 4, 6, 8, 8, 12, 20, 30, 45])
    ]
    rows = [
        (doc_id, prose(100 + doc_id, rng.randrange(200), 150)) for doc_id in range(60)
    ]
    expected = []
    for doc_id, text in rows:
        for template_id, template in enumerate(templates):
            for start in range(0, len(text.split()), template.stride):
                shared_words = set(
                    text.split()[start : start + 2 * template.stride]
                ) & set(template.words)
                if (
                    containment := len(shared_words) / len(set(template.words))
                ) >= template.threshold:
                    expected.append((doc_id, start, template_id, containment))
    matches_df = (
        LicenseScan(documents(spark, rows), templates).matches().drop("label", "places")
    )
    assert len({template_id for _, _, template_id, _ in expected}) > 5
    assert to_sorted_tuples(matches_df.collect()) == to_sorted_tuples(expected)


def test_counts_each_phrase_occurrence_once_regardless_of_block_boundaries(spark):
    rows = [
        (offset, "x " * offset + "Under the\nMIT-License; CC BY-NC cc by nc")
        for offset in range(18)
    ]
    rows += [
        (50, "license mit the under, nc by cc"),
        (51, "under the mıt license"),
        (52, "cc by nc " * 500),
    ]
    rows += [
        (53, prose(1, 200_000) + " Apache License, Version 2.0"),
        (54, "cc by nc"),
        (54, "cc by nc"),
    ]
    rows += EDGE_CASE_DOCUMENTS
    actual = (
        LicenseScan(documents(spark, rows, extra=("words", "row_id", "label", "score")))
        .per_document()
        .collect()
    )
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(
        reference_phrase_summary(*row) for row in rows
    )
    assert all(
        row.labels == row.verbatim_labels and row.score == bool(row.labels)
        for row in actual
    )


def test_matches_reworded_notice_but_not_scattered_words(spark):
    notice = "Redistribution and use in source or binary\n * form, with or without changes, are permitted provided"
    notice += " that the following conditions are met"
    scattered = f" {prose(2, 30)} ".join(notice.split())
    result_df = LicenseScan(
        documents(spark, [(1, f"{prose(1, 61)} {notice}"), (2, scattered)])
    ).per_document()
    assert sorted(result_df.select("doc_id", "labels", "score").collect()) == [
        (1, ["bsd"], 17 / 19),
        (2, [], 0),
    ]


def test_name_matching_respects_word_order_and_prefers_more_specific_license(spark):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
    notice += "General Public License as published by the Free Software Foundation"
    expected = {
        "Licensed as CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
        "Licensed as CC BY-SA 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-sa",
        ],
        "We reserved all the tables for the human rights dinner": [],
        notice.format("GNU Lesser"): ["lgpl"],
        notice.format("GNU Affero"): ["agpl"],
        notice.format(""): ["gpl"],
        notice.format("GNU")
        + ", or the GNU Lesser General Public License": ["gpl", "lgpl"],
    }
    actual = sorted(
        LicenseScan(documents(spark, list(enumerate(expected))))
        .per_document()
        .collect()
    )
    assert [row.labels for row in actual] == list(expected.values())
    assert [row.n_verbatim for row in actual] == [1, 0, 0, 0, 0, 0, 0] and actual[
        2
    ].score == 0


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert LicenseScan(documents(spark, [])).per_document().collect() == []
    with pytest.raises(ValueError):
        LicenseTemplate("none", " ... ")


def test_license_scan_query_on_sample_corpus(spark, sample_dir, sample_documents):
    actual = queries.license_scan(spark, sample_dir).collect()
    expected = [reference_phrase_summary(*row) for row in sample_documents]
    assert sorted(row[:6] for row in actual) == sorted(
        (*row[:5], ",".join(row[5])) for row in expected
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
