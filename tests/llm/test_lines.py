"""Test line deduplication against a brute-force reference and hand-computed examples."""

import string
from collections import Counter

import duckdb
import pytest
from rentmart.llm.lines import (
    deduplicate_lines,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
)


def reference_dedup(rows):
    first_doc_by_key = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(string.whitespace)) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_deduplicates_by_normalized_line_and_keeps_lowest_doc_id(spark):
    rows = [
        (
            2,
            "\t TEN LETTER\r\nnine long\nÉ ten long\nonly in this one\nonly in this one\n ten letter\n",
        ),
        (1, "ten letter\nnine long\né ten long\nten letter"),
        (3, "ten letter\nTen Letter"),
        (4, None),
    ]
    docs = make_documents_df(spark, rows, n_chars=[7, 7, 7, None])
    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    remaining_text = rows[0][1].partition("\n")[2]
    actual = sorted(deduplicated.select("doc_id", "text", "n_chars").collect())
    assert actual == [
        (1, rows[1][1], 7),
        (2, remaining_text, len(remaining_text)),
        (3, "", 0),
        (4, None, None),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_edge_cases_and_hot_key_match_reference(request, session):
    rows = EDGE_CASE_ROWS + [
        (1000, generate_text("long", 30_000) + "\nand an end of its own"),
        (None, "in every document"),
    ]
    rows += [
        (5000 - n, f"in every document\nin two documents: {n // 2}")
        for n in range(3000)
    ]
    actual = deduplicate_lines(
        make_documents_df(request.getfixturevalue(session), rows)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_dedup(rows))


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    lines = [
        "a shared line" if line_no in (1, 63, 130) else "" for line_no in range(200)
    ]
    (bitmap,) = build_keep_bitmaps(
        make_documents_df(spark, [(1, "a shared line"), (2, "\n".join(lines))])
    ).collect()
    assert (bitmap.document.doc_id, bitmap.n_dropped, bitmap.keep) == (
        2,
        3,
        {0: 2**63 - 1 - 2, 2: ~4},
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []
