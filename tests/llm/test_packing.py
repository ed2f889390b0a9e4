"""Tests that packed sequences match the tokenizer's ids and stay close to the minimum sequence count."""

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentmart.llm.packing import pack_best_fit, pack_documents, assemble_sequences
from rentmart.llm.tokens import (
    LETTERS,
    PUNCTUATION,
    token_ids_to_bytes,
    default_tokenizer_file,
    encoder,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), np.array(
                piece_ids, "<u4"
            ).tobytes()


def check_and_assemble_sequences(pieces, rows, capacity):
    """Assert that all pieces are present and contiguous, then return the token ids of each sequence."""
    assert Counter((*piece[:4], bytes(piece.ids)) for piece in pieces) == Counter(
        reference_pieces(rows, capacity)
    )
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            len(sequences[piece.sequence_id]) == 4 * piece.offset
            and piece.offset + piece.length <= capacity
        )
        sequences[piece.sequence_id] += piece.ids
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(str(path))
    encode = encoder(path.read_text(encoding="utf-8"))
    for text in [
        EDGE_CASE_ROWS[4][1],
        "",
        "a  b\n\n's it's 'LL",
        "x ́ y\x85z　",
        "a<|endoftext|> b",
        "ΟΔΟΣ ΟΔΟΣ İ",
    ]:
        assert encode(text.encode()) == token_ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_best_fit_picks_bin_with_least_remaining_capacity():
    bins, offsets = pack_best_fit(np.array([1, 8, 5, 4, 2]), 10)
    assert bins.tolist() == [2, 1, 2, 2, 1] and offsets.tolist() == [9, 0, 0, 5, 8]


def test_sample_sequence_count_is_near_lower_bound(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    pieces = pack_documents(make_documents_df(spark, rows)).collect()
    assert len(check_and_assemble_sequences(pieces, rows, 2048)) <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_edge_case_rows_round_trip(spark):
    rows = EDGE_CASE_ROWS + [(n, "a " * n) for n in (2046, 2047, 2048, 4095)]
    pieces_df = pack_documents(make_documents_df(spark, rows))
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    } == check_and_assemble_sequences(pieces_df.collect(), rows, 2048)


def test_underfull_bins_are_merged_hierarchically(spark_without_broadcasts):
    """Each group fills only a fraction of a sequence, so all packing happens at the higher merge levels."""
    rows = [(n, "a") for n in range(600)]
    pieces = pack_documents(
        make_documents_df(spark_without_broadcasts, rows), capacity=400, group_size=20
    ).collect()
    assert len(check_and_assemble_sequences(pieces, rows, 400)) <= 4


def test_any_underfull_bin_can_merge_across_groups(spark_without_broadcasts):
    """Two groups produce 40 bins with spare capacity, and eight more groups each produce one bin that fits in it."""
    rows = list(enumerate(["a " * 55] * 40 + ["a"] * 160))
    docs_df = make_documents_df(spark_without_broadcasts, rows).coalesce(1)
    assert (
        len(
            check_and_assemble_sequences(
                pack_documents(docs_df, capacity=100, group_size=20).collect(),
                rows,
                100,
            )
        )
        == 40
    )


@pytest.mark.parametrize("nr_short", [0, 1])
def test_merging_terminates_when_many_bins_stay_underfull(spark, nr_short):
    rows = list(enumerate(["a " * 55] * 200 + ["a"] * nr_short))
    pieces = pack_documents(
        make_documents_df(spark, rows).coalesce(1), capacity=100, group_size=10
    ).collect()
    assert len(check_and_assemble_sequences(pieces, rows, 100)) == 200


def test_empty_table(spark):
    assert (
        assemble_sequences(pack_documents(make_documents_df(spark, []))).collect() == []
    )


def test_encoder_matches_reference_tokenizer_on_random_text():
    path = Path(default_tokenizer_file())
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(path))
    encode = encoder(path.read_text(encoding="utf-8"))
    alphabet = (
        LETTERS + LETTERS.upper() + PUNCTUATION * 3 + " " * 40 + "'1-ÿŸẞµ\u0301\n"
    )
    for text in ("".join(rng.choices(alphabet, k=200)) for _ in range(500)):
        assert encode(text.encode()) == token_ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )
