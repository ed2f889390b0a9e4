"""Cross-document line deduplication, to remove boilerplate such as menus, footers and licence notices.

Only 128-bit line hashes are sorted, and the result is a small bitmap per document, so text is not shuffled until the
bitmaps are applied. Uses only built-in Spark functions.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    broadcast,
    btrim,
    coalesce,
    col,
    expr,
    first,
    left,
    lit,
    posexplode,
    size,
    split,
    translate,
    try_element_at,
    when,
)

from rentmart.llm.corpus import (
    document_key,
    with_document_key,
    select_texts,
    text_or_empty,
)
from rentmart.operators.skew import find_hot_keys
from rentmart.sources.scratch import materialize

MIN_KEY_LENGTH = 10
WORD_BITS = 64

LINE_HASH_COLUMNS = ["hash", "second_hash"]


def build_keep_bitmaps(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return ``document``, ``n_dropped`` and a ``keep`` bitmap for each document that has lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A line whose key has at least
    ``min_key_length`` code points is kept in the lowest ``doc_id`` that contains it, including any repeats there, and
    dropped from all other documents. Rows with the same id count as one document, as do all rows with a null id,
    which sort last.

    ``keep`` maps ``n`` to a 64-bit word for lines ``64 n`` to ``64 n + 63``, least significant bit first. The map is
    sparse: words with all bits set are omitted.
    """
    first_doc_id = first("document.doc_id").over(
        Window.partitionBy(*LINE_HASH_COLUMNS, "run")
        .orderBy(col("document.doc_id").asc_nulls_last(), "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    duplicate_lines = (
        _salt_hot_lines(materialize(_hash_lines(docs, min_key_length)))
        .repartitionByRange(*LINE_HASH_COLUMNS, "run")
        .withColumn("owner", coalesce("hot_owner", first_doc_id))
        .filter("NOT owner <=> document.doc_id")
    )
    bitmap_words = duplicate_lines.groupBy(
        "document", expr(f"int(position DIV {WORD_BITS}) AS word")
    ).agg(expr(f"bit_or(shiftleft(1L, position % {WORD_BITS})) AS dropped"))
    return bitmap_words.groupBy("document").agg(
        expr("sum(bit_count(dropped)) AS n_dropped"),
        expr(
            "map_from_entries(sort_array(collect_list(struct(word, ~dropped)))) AS keep"
        ),
    )


def deduplicate_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for every row.

    A null or empty text counts as one empty line. Duplicate rows get the same result.
    """
    joined = _with_bitmaps(select_texts(docs), min_key_length)
    return joined.select(
        "row.doc_id",
        size(split("row.text", "\n")).cast("long").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        _apply_keep_bitmap(col("row.text"), col("keep")).alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return all rows of ``docs`` with the duplicate lines found by :func:`build_keep_bitmaps` removed.

    A text may become empty; nulls are preserved. If there is an ``n_chars`` column, it is updated for changed texts.
    """
    deduped = _with_bitmaps(docs, min_key_length).withColumn(
        "text", _apply_keep_bitmap(col("row.text"), col("keep"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("keep").isNull(), col("row.n_chars")).otherwise(length)
        )
    return deduped.select(row.alias("row")).select("row.*")


def _hash_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty())
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(string.whitespace))
    keys = lines.filter(
        F.length(left(trimmed, lit(min_key_length))) >= min_key_length
    ).select(
        "document",
        "position",
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase).alias("key"),
    )
    return keys.selectExpr(
        "xxhash64(key) AS hash",
        "xxhash64(1, key) AS second_hash",
        "document",
        "position",
    )


def _salt_hot_lines(lines: DataFrame) -> DataFrame:
    """Add a per-document salt (``run``) and the lowest doc id (``hot_owner``) for lines too frequent for one task."""
    hot_keys = find_hot_keys(lines, "hash")
    if hot_keys:
        hot_lines = hot_keys.mark(lines, "is_hot").filter("is_hot")
        owners = hot_lines.groupBy(*LINE_HASH_COLUMNS).agg(
            F.min("document.doc_id").alias("hot_owner")
        )
        lines = lines.join(broadcast(materialize(owners)), LINE_HASH_COLUMNS, "left")
    else:
        lines = lines.withColumn("hot_owner", lit(None).cast("long"))
    return lines.withColumn("run", expr("if(hot_owner IS NULL, 0, document.doc_id)"))


def _with_bitmaps(docs: DataFrame, min_key_length: int) -> DataFrame:
    # Bitmaps grow with the corpus, so they are never broadcast. Materializing them lets Spark split a skewed join.
    bitmaps = materialize(build_keep_bitmaps(docs, min_key_length)).hint("merge")
    return with_document_key(docs).join(bitmaps, "document", "left")


def _apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    def is_kept(_: Column, position: Column) -> Column:
        word = try_element_at(bitmap, (position / WORD_BITS).cast("int"))
        return coalesce(bit_get(word, position % WORD_BITS) == 1, lit(True))

    return when(bitmap.isNull(), text).otherwise(
        array_join(F.filter(split(text, "\n"), is_kept), "\n")
    )
