"""Synthetic text and tables for testing the training-data operators."""

import random
import re
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ke li mo nu pa re si to".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3, 4)
    for parts in product(SYLLABLES, repeat=length)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row counts kept keep fingerprint hash size piece score _position _salt a.b".split()


def generate_text(seed, num_words, words_per_line=20):
    """Generate synthetic text whose word frequencies follow Zipf's law."""
    words = random.Random(seed).choices(
        VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=num_words
    )
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


# Nulls, empty and very long texts, unusual characters, ties, a duplicate row, and two texts with the same id.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "One"),
    (
        905,
        "École ÉCOLE   😀 naïve é <b>#1</b>\x1c\x00 ΟΔΟΣ 漢字\r\n\n100% & more\n100% & more\n",
    ),
    (906, generate_text("long", 60_000)),
    (907, "x" * 100_000),
    (908, generate_text("tie", 40)),
    (909, generate_text("tie", 40)),
    (910, generate_text("repeated", 40)),
    (910, generate_text("repeated", 40)),
    (911, generate_text("first", 40)),
    (911, generate_text("second", 40)),
    (None, generate_text("tie", 40)),
    (None, generate_text("nameless", 40)),
    (None, None),
    (-(2**63), generate_text("lowest", 40)),
]


def make_document_table(rows, **extra_columns):
    """Build an Arrow table from (id, text) rows, adding a column for each name in ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
        | extra_columns
    )


def make_documents_df(spark, rows, **extra_columns):
    return spark.createDataFrame(make_document_table(rows, **extra_columns))


def make_df(spark, rows, ddl):
    """Create a DataFrame with the schema ``ddl``, using Arrow to avoid starting a Python worker."""
    schema = spark.createDataFrame([], ddl).limit(0).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def read_sample_rows(data_dir, table, scale="sf0.01"):
    return pq.read_table(data_dir / scale / f"{table}.parquet").to_pylist()
