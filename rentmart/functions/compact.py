"""Compact binary encodings of IDs and rows that reduce shuffle size.

Spark's default shuffle codec only compresses repeated sequences, so a random UUID string still takes 36 bytes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    replace,
    sha2,
    to_json,
    unhex,
    when,
)

UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# The 1-based start position and length of each group within a UUID's 32 hex digits.
UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def get_id_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns that end in ``_id``."""
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name.endswith("_id")
    ]


def encode_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode string columns as binary, preserving equality but not sort order.

    A lowercase UUID takes 16 bytes. Any other string keeps its UTF-8 bytes, with a null byte appended if it has
    16 or more so that it cannot collide with an encoded UUID.
    """

    def encode(text: Column) -> Column:
        raw_bytes = text.cast("binary")
        return (
            when(octet_length(text) < 16, raw_bytes)
            .when(text.rlike(UUID_PATTERN), unhex(replace(text, lit("-"))))
            .otherwise(concat(raw_bytes, lit(b"\0")))
        )

    return df.withColumns({name: encode(col(name)) for name in columns})


def decode_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode columns encoded by :func:`encode_ids` back to strings."""

    def decode(encoded: Column) -> Column:
        size = length(encoded)
        hex_digits = F.hex(encoded)
        uuid = lower(
            concat_ws("-", *(hex_digits.substr(*group) for group in UUID_GROUPS))
        )
        raw_bytes = when(size < 16, encoded).otherwise(encoded.substr(lit(1), size - 1))
        return when(size == 16, uuid).otherwise(raw_bytes.cast("string"))

    return df.withColumns({name: decode(col(name)) for name in columns})


def row_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 row hash truncated to 128 bits, for null-safe comparison of rows with the same schema."""
    row_json = to_json(array(*(col(name).cast("string") for name in columns)))
    return unhex(sha2(row_json, 256).substr(1, 32))
