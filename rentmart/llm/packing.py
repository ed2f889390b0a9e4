"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Each task tokenizes its partition and applies best-fit decreasing bin packing. Nearly full bins are final, and their
tokens are never shuffled. Underfilled bins are merged hierarchically: each level treats the underfilled bins of many
earlier groups as items and repacks them, until no two remaining bins fit into one sequence.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from rentmart.llm.corpus import select_texts
from rentmart.llm.tasks import Batches, map_batches
from rentmart.llm.tokens import (
    ID_BYTES,
    token_ids_to_bytes,
    default_tokenizer_file,
    encoder,
)
from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

# Number of items packed per group. Best fit leaves at most one half-empty bin per group, and every merge requires
# such a bin, so the merge tree stays shallow.
GROUP_SIZE = 10_000
MIN_GROUP_SIZE = 10
FULL_BIN_THRESHOLD = 0.99

ROWS_PER_BATCH = 1024

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
PLACEMENT_SCHEMA = "sequence_id long, offset long, fill long, is_open boolean"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return a row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields one token. Documents
    longer than ``capacity`` are split into full-length pieces and a remainder; ``start`` is a piece's token offset in
    its document. ``ids`` holds its token ids as little-endian uint32 values. Pieces are contiguous within a sequence,
    starting at ``offset`` 0. Every row is packed, including duplicates and null ids. Pieces of equal length are placed
    in input order, so the result depends on the input partitioning.
    """
    if capacity < 1 or group_size < MIN_GROUP_SIZE:
        raise ValueError(
            f"capacity must be at least 1 and group_size at least {MIN_GROUP_SIZE}"
        )
    vocabulary = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenize = partial(
        _tokenize_and_split,
        docs.sparkSession.sparkContext.broadcast(vocabulary),
        capacity,
        end_id,
    )
    schema = f"doc_id long, piece int, start long, length long, ids binary, {PLACEMENT_SCHEMA}"
    pieces = materialize(
        map_batches(
            select_texts(docs),
            lambda batches: _pack_partition(tokenize(batches), capacity, group_size),
            schema,
        )
    )
    return _merge_open_bins(pieces, capacity, group_size).select(
        *PIECE_SCHEMA.names, "sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output by sequence into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset using best-fit decreasing. A bin's id is the index of its first item."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_fit_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def _tokenize_and_split(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[tuple]:
    encode = encoder(vocabulary.value)
    eos_bytes = token_ids_to_bytes([end_id])
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encode(text.as_buffer().to_pybytes()) + eos_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                piece_bytes = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, piece_index, start, len(
                    piece_bytes
                ) // ID_BYTES, piece_bytes


def _pack_partition(pieces: Iterator[tuple], capacity: int, group_size: int) -> Batches:
    for first_item_id in count(TaskContext.get().partitionId() << 33, group_size):
        columns = dict(zip(PIECE_SCHEMA.names, zip(*islice(pieces, group_size))))
        if not columns:
            return
        lengths = np.array(columns["length"])
        placements = _assign_bins(
            first_item_id + np.arange(len(lengths)), lengths, capacity
        )
        for start in range(0, len(lengths), ROWS_PER_BATCH):
            rows = slice(start, start + ROWS_PER_BATCH)
            piece_arrays = {
                field.name: pa.array(columns[field.name][rows], field.type)
                for field in PIECE_SCHEMA
            }
            yield pa.record_batch(
                piece_arrays
                | {name: values[rows] for name, values in placements.items()}
            )
        columns.clear()


def _assign_bins(
    items: np.ndarray, lengths: np.ndarray, capacity: int
) -> dict[str, np.ndarray]:
    """Return :data:`PLACEMENT_SCHEMA` columns for a group. A bin has its first item's id and is open if underfilled."""
    bins, offsets = pack_best_fit(lengths, capacity)
    fills = np.bincount(bins, lengths, len(lengths)).astype(np.int64)[bins]
    return {
        "sequence_id": items[bins],
        "offset": offsets,
        "fill": fills,
        "is_open": fills < FULL_BIN_THRESHOLD * capacity,
    }


def _merge_open_bins(
    placements: DataFrame, capacity: int, group_size: int, level: int = 0
) -> DataFrame:
    """Recursively merge open bins and return ``placements`` with updated sequence ids and offsets.

    An open bin is skipped only if even the smallest one does not fit into it, since it cannot merge with any.
    """
    open_bins = placements.filter("is_open AND offset = 0").selectExpr(
        "sequence_id AS item", "fill AS length"
    )
    counts_by_length = dict(open_bins.groupBy("length").count().collect())
    max_length = capacity - min(counts_by_length, default=capacity)
    nr_bins = sum(
        bin_count
        for length, bin_count in counts_by_length.items()
        if length <= max_length
    )
    if nr_bins < 2:
        return placements
    nr_groups = math.ceil(nr_bins / group_size)

    def pack_group(group: pa.Table) -> pa.Table:
        items, lengths = (
            column.to_numpy()
            for column in group.select(["item", "length"]).sort_by("item").columns
        )
        return pa.table({"item": items, **_assign_bins(items, lengths, capacity)})

    # Salt the hash with the level; otherwise two mergeable bins might never land in the same group.
    group_id = pmod(xxhash64("item", lit(level)), lit(nr_groups))
    grouped = (
        open_bins.filter(col("length") <= max_length)
        .withColumn("group", group_id)
        .groupBy("group")
    )
    merged = materialize(
        grouped.applyInArrow(pack_group, f"item long, {PLACEMENT_SCHEMA}")
    )
    if nr_groups > 1:
        merged = _merge_open_bins(merged, capacity, group_size, level + 1)
    moves = merged.filter("item != sequence_id")
    moves = materialize(
        moves.selectExpr(
            "item AS sequence_id", "sequence_id AS moved_into", "offset AS moved_by"
        )
    )
    updated = lookup_join(
        placements.filter("is_open"), moves, "sequence_id"
    ).withColumns(
        {
            "sequence_id": coalesce("moved_into", "sequence_id"),
            "offset": col("offset") + zeroifnull("moved_by"),
        }
    )
    return placements.filter("NOT is_open").unionByName(
        updated.select(*placements.columns)
    )
