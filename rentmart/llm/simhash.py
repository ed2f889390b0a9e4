"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

Candidate generation has no false negatives: see :mod:`rentmart.llm.golay`. Clustering shuffles no text, fingerprints
are deduplicated before the join, and skewed buckets are split into blocks verified by separate tasks. In a very large
cluster, most fingerprints are connected after a few blocks and need not be compared with each other in the rest.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rentmart.llm import golay
from rentmart.llm.corpus import document_key, with_document_key
from rentmart.llm.tasks import Batches, map_batches, apply_text_udf
from rentmart.llm.words import join_to_bytes, split_words
from rentmart.operators.components import connected_components
from rentmart.operators.dedup import first_per_key
from rentmart.operators.joins import lookup_join
from rentmart.operators.skew import nr_tasks
from rentmart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

BLOCK_SIZE = 512
ROWS_PER_BATCH = 1024

# Blocks per bucket that a fingerprint probes in the first pass. The second pass covers members not yet connected to it.
FIRST_BLOCKS = 4

# Sample 1 in N fingerprints to estimate bucket sizes. This only affects where a pair is verified; none is skipped.
SIZING_STRIDE = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest ID in its group).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in over half of the
    XXH64 hashes of all the text's shingles. A text with too few words is a single shingle; null or blank text has
    fingerprint 0. Documents whose fingerprints are within Hamming distance ``max_distance`` (at most 4) share an edge,
    and each group is a connected component. Duplicate rows are preserved. Rows with a null ID are clustered like any
    other, and a group containing only such rows has a null ``component_id``.
    """
    doc_fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return lookup_join(doc_fingerprints, representatives, "fingerprint").select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group from :func:`find_near_duplicate_groups`."""
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    retained_keys = representatives.where("fingerprint = component").select(
        col("leader").alias("document")
    )
    # With the retained keys on the left, Spark reuses the join's partitioning to deduplicate without another shuffle.
    return first_per_key(
        retained_keys.join(with_document_key(docs), "document"), "document", "document"
    ).select("row.*")


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would. Pairs are never
    materialized: each fingerprint is joined to a bucket's block as a single row, and tasks emit only a spanning forest
    of the verified pairs. Buckets with more than :data:`FIRST_BLOCKS` blocks get a second pass, which skips only pairs
    that the first pass already connected.
    """
    if not 0 <= max_distance <= golay.MAX_ERRORS:
        raise ValueError(
            f"the keys find fingerprints that differ in 0 to {golay.MAX_ERRORS} bits, not {max_distance}"
        )
    sampled = _keys(
        fingerprints.where(xxhash64("fingerprint") % SIZING_STRIDE == 0),
        golay.stored_keys,
    )
    sizes = sampled.groupBy("key").agg(
        ceil(F.count("*") * SIZING_STRIDE / block_size).cast("int").alias("nr_blocks")
    )
    skewed_buckets = materialize(sizes.where("nr_blocks > 1"))
    nr_blocks = coalesce("nr_blocks", lit(1))
    join_sides = [
        _keys(fingerprints, key_func)
        for key_func in (golay.stored_keys, golay.probing_keys)
    ]
    build_df, probe_df = (
        lookup_join(df, skewed_buckets, "key", spread_by="fingerprint")
        for df in join_sides
    )
    replicated_probes = probe_df.withColumn(
        "turn", _explode_range(least(nr_blocks, lit(FIRST_BLOCKS)))
    )
    edges = _find_verified_edges(
        build_df.withColumn("block", _fingerprint_block_id(nr_blocks)),
        replicated_probes.withColumn(
            "block", (_fingerprint_block_id(nr_blocks) + col("turn")) % nr_blocks
        ),
        max_distance,
    )
    second_pass_keys = skewed_buckets.where(col("nr_blocks") > FIRST_BLOCKS).select(
        "key"
    )
    if second_pass_keys.isEmpty():
        return edges

    components = materialize(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )

    def with_components(join_side: DataFrame) -> DataFrame:
        df = materialize(
            lookup_join(
                join_side, second_pass_keys, "key", "left_semi", spread_by="fingerprint"
            )
        )
        return lookup_join(df, components, "fingerprint").withColumn(
            "component", coalesce("component", "fingerprint")
        )

    second_pass_sides = assign_comparison_blocks(
        *map(with_components, join_sides), block_size
    )
    return components.toDF("a", "b").unionByName(
        _find_verified_edges(*second_pass_sides, max_distance)
    )


def assign_comparison_blocks(
    build_df: DataFrame, probe_df: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``block`` column to both join sides so that all cross-component pairs in a bucket are compared.

    Both inputs have ``key``, ``fingerprint`` and ``component`` columns. A bucket's largest component gets dedicated
    blocks, numbered after the others. Its fingerprints probe only the other blocks, so the cost is proportional to the
    bucket size times the number of members outside that component.
    """
    component_sizes = build_df.groupBy("key", "component").count().groupBy("key")
    buckets = materialize(
        component_sizes.agg(
            max_by("component", struct("count", "component")).alias("largest"),
            ceil(F.max("count") / block_size).alias("nr_inside"),
            ceil((F.sum("count") - F.max("count")) / block_size).alias("nr_outside"),
        )
    )
    build_df, probe_df = (
        lookup_join(df, buckets, "key", "inner", spread_by="fingerprint")
        for df in (build_df, probe_df)
    )
    in_largest = col("component") == col("largest")
    nr_inside = col("nr_inside")
    nr_outside = col("nr_outside")
    block = when(in_largest, nr_outside + _fingerprint_block_id(nr_inside)).otherwise(
        _fingerprint_block_id(nr_outside)
    )
    nr_probed = when(in_largest, nr_outside).otherwise(nr_outside + nr_inside)
    return build_df.withColumn("block", block), probe_df.where(
        nr_probed > 0
    ).withColumn("block", _explode_range(nr_probed))


def _fingerprint_block_id(nr_blocks: Column) -> Column:
    return pmod(F.hash("fingerprint"), nr_blocks)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _find_verified_edges(
    build_df: DataFrame, probe_df: DataFrame, max_distance: int
) -> DataFrame:
    """Join both sides on ``key`` and ``block``, and return edges that connect fingerprints within ``max_distance``."""
    # Force a sort-merge join: Spark cannot see the key fan-out, so it would underestimate and broadcast the blocks.
    blocks = (
        build_df.groupBy("key", "block")
        .agg(collect_set("fingerprint").alias("members"))
        .hint("merge")
    )
    candidates = probe_df.join(blocks, ["key", "block"]).where(
        "fingerprint > array_min(members)"
    )
    return map_batches(
        candidates.select("fingerprint", "members"),
        partial(_verify_candidates, max_distance),
        "a long, b long",
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``fingerprint``, and each fingerprint's ``component`` and representative (``leader``)."""
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select(document_key(), fingerprint.alias("fingerprint"))
    )
    min_document = min_by("document", struct(isnull("document.doc_id"), "document"))
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_document.alias("document"))
    )
    edges = find_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    joined = lookup_join(
        distinct,
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    clustered = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = clustered.groupBy("component").agg(min_document.alias("leader"))
    return doc_fingerprints, materialize(
        lookup_join(
            clustered.drop("document"),
            representatives,
            "component",
            spread_by="fingerprint",
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_rows = split_words(pc.ascii_lower(texts))
    nr_words = np.bincount(word_rows, minlength=len(texts))
    text_ends = np.cumsum(nr_words)[word_rows]
    shingle_ends = (
        np.arange(len(word_rows)) + np.minimum(nr_words, shingle_words)[word_rows]
    )
    shingle_starts = np.flatnonzero(shingle_ends <= text_ends)

    content = join_to_bytes(words, " ")
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy() + 1)])
    spans = zip(
        offsets[shingle_starts].data, (offsets[shingle_ends[shingle_starts]] - 1).data
    )
    hashes = np.fromiter(
        (xxh64_intdigest(content[a:b], HASH_SEED) for a, b in spans),
        "<u8",
        len(shingle_starts),
    )

    # Building a histogram for each of the eight bytes is much faster than unpacking 64 bits per shingle.
    bin_offsets = word_rows[shingle_starts] * 256
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    votes = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ (2.0 * byte_to_bits - 1)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _keys(
    fingerprints: DataFrame,
    key_func: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    def generate_keys(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            yield pa.record_batch(
                list(key_func(batch["fingerprint"].to_numpy())),
                names=["key", "fingerprint"],
            )

    # Repartition first, because key generation expands a small file of fingerprints about 100x.
    repartitioned = fingerprints.repartition(nr_tasks(fingerprints), "fingerprint")
    return map_batches(repartitioned, generate_keys, "key long, fingerprint long")


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        members = batch["members"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["members"].value_lengths().to_numpy()
        )
        matches = np.flatnonzero(
            np.bitwise_count((probes ^ members).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(
            list(_to_star_edges(probes[matches], members[matches])), names=["a", "b"]
        )


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its connected component."""
    endpoints, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]
