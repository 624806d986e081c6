"""Tests for licence notice detection. The modified and malformed notices are synthetic."""

import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df
from tickerloom.llm.licences import NOTICES, LicenceNotice, scan_licences

MIT_GRANT_TEMPLATE = (
    "Permission is hereby granted, free of charge, to any {} obtaining a copy of this software "
    "and associated documentation files (the Software), to deal in the Software {} restriction"
)


def test_detects_every_verbatim_notice(spark):
    texts = [notice.wording.replace("[", "").replace("]", "") for notice in NOTICES]
    for notice_index, matches in enumerate(
        collect_by_doc_id(scan_licences(make_docs_df(spark, texts)), "matches")
    ):
        assert (notice_index, 1.0) in [(match.notice, match.score) for match in matches]


def test_fuzzy_match_requires_key_phrases_and_most_words(spark):
    key_phrases_only = (
        "Permission is hereby granted, free of charge, "
        + "blah " * 20
        + "without restriction"
    )
    texts = [
        MIT_GRANT_TEMPLATE.format("kind human being", "without"),
        MIT_GRANT_TEMPLATE.format("person", "with"),
        key_phrases_only,
    ]
    fuzzy_matches, *other_matches = collect_by_doc_id(
        scan_licences(make_docs_df(spark, texts)), "matches"
    )
    assert [match.label for match in fuzzy_matches] == ["mit"] and 0.9 < fuzzy_matches[
        0
    ].score < 1
    assert other_matches == [[], []]


def test_matches_report_offsets_and_never_span_documents(spark):
    texts = [
        "Ünder the MIT\nlicense; CC BY-NC 4.0",
        "submit license",
        "the MIT",
        "License, then",
    ]
    texts += ["word " * 100_000 + "Apache License", *EDGE_CASE_TEXTS]
    scanned_df = scan_licences(make_docs_df(spark, texts).coalesce(1))
    rows = collect_by_doc_id(scanned_df, "licences", "matches")
    assert [row[0] for row in rows] == [
        ["cc-by-nc", "mit"],
        [],
        [],
        [],
        ["apache"],
        *[[]] * 8,
    ]
    locations = [
        (match.first_word, texts[0][match.start : match.end]) for match in rows[0][1]
    ]
    assert locations == [(2, "MIT\nlicense"), (4, "CC BY-NC")]
    assert rows[4][1][0].first_word == 100_000


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = make_df(
        spark, "text string, matches int, word int", [("MIT License", 1, None)] * 2
    )
    assert (
        collect_sorted_rows(scan_licences(docs_df), "licences", "word")
        == [(["mit"], None)] * 2
    )
    assert scan_licences(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(docs_df, [LicenceNotice("vague", "no brackets here")])
