"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, make_document_table, generate_text

FOOTER = generate_text("footer", 60, words_per_line=60)
BENCHMARK_ITEM = generate_text("item", 40, words_per_line=40)

CLEAN_DOCS = [(n, generate_text(n, 100)) for n in range(30)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 100).replace(" ", "|| ")) for n in range(30, 40)
]
INJECTED_DOCS = [
    (40, generate_text(40, 100) + "\n" + FOOTER),
    (41, generate_text(41, 100) + "\n" + FOOTER),
    (42, generate_text(0, 100, words_per_line=33).title()),
    (43, f"{generate_text(43, 50)} {BENCHMARK_ITEM} {generate_text(44, 50)}"),
]


def write_corpus(folder, rows):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    labels = pa.table({"doc_id": list(range(36)), "quality": [1] * 30 + [0] * 6})
    pq.write_table(labels[: len(rows)], folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]})[: len(rows)],
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input table followed by each stage's output."""
    folder = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(
        spark,
        write_corpus(
            folder, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
        ),
        str(folder),
    )
    return [
        pq.read_table(folder / name)
        for name in ("documents.parquet", *dict(corpus_pipeline.STAGES))
    ]


def test_each_stage_drops_expected_documents(stages):
    ids = [Counter(table["doc_id"].to_pylist()) for table in stages]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        Counter([*range(30, 40), 901, 902, 903, 904, 907, None]),
        Counter(),
        Counter([42, 910, None]),
        Counter([43]),
        Counter(),
    ]
    assert ids[-1].keys() == ids[-2].keys()


def test_preserves_columns_and_clean_text_and_removes_duplicate_lines(stages):
    assert all(table.column_names == stages[0].column_names for table in stages[:-1])
    texts = dict(zip(*stages[-2].select(["doc_id", "text"]).to_pydict().values()))
    assert [(n, texts[n]) for n in (*range(30), 40, 41, 909)] == [
        *CLEAN_DOCS,
        INJECTED_DOCS[0],
        (41, generate_text(41, 100)),
        (909, ""),
    ]


def test_empty_tables(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
