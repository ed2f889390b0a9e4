"""Format conversations of text, images, audio and documents as training text with a loss mask.

A turn is rendered as ``<turn ROLE>CONTENT</turn>`` plus a newline, and the n-th attachment as ``<image n/>``,
``<audio n/>`` or ``<document n/>``. In roles and texts, ``&``, ``<`` and ``>`` are XML-escaped, so content cannot
close a turn or inject a new one, and it round-trips through :func:`parse_turns`. Uses only built-in Spark functions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import materialize

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TURN_END = "</turn>\n"
TURN_PATTERN = f"(?s)<turn ([^>]*)>(.*?){TURN_END}"

LOSS_ROLE = "assistant"
MAX_TURNS = 512
TURN_ORDER = ("turn", "role", "parts")


def escape(text: Column) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), ESCAPES, text
    )


def unescape(text: Column) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
        reversed(ESCAPES),
        text,
    )


def make_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of type ``part_type``. Omitted :data:`PART_FIELDS` are null."""
    values = {"type": lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def make_fragment(
    markup: Column,
    n_tokens: Column,
    attachment_type: str | None = None,
    uri: Column | None = None,
) -> Column:
    """Build an output fragment. Fragments with an ``attachment_type`` get a numbered placeholder later."""
    return F.struct(
        markup.alias("markup"),
        n_tokens.cast("long").alias("n_tokens"),
        lit(attachment_type).cast("string").alias("attached"),
        lit(uri).cast("string").alias("uri"),
        lit(False).alias("is_trained"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each content part to an output fragment (see :func:`make_fragment`) with its expanded token count.

    Set the token rates to match your encoders, or override a ``visit_`` method. A null type is treated as text and an
    unknown type as a document. Missing sizes fall back to the defaults below.
    """

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: int = 25
    default_seconds: int = 30
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part, estimating one token per four bytes."""
        text = coalesce(part["text"], lit(""))
        return make_fragment(escape(text), ceil(octet_length(text) / 4))

    def visit_image(self, part: Column) -> Column:
        dimensions = (
            coalesce(part[name], lit(self.default_pixels))
            for name in ("width", "height")
        )
        patch_cols, patch_rows = (
            ceil(pixels / self.patch_pixels) for pixels in dimensions
        )
        return make_fragment(lit(""), patch_cols * patch_rows, "image", part["uri"])

    def visit_audio(self, part: Column) -> Column:
        seconds = coalesce(part["seconds"], lit(self.default_seconds))
        return make_fragment(
            lit(""), ceil(seconds * self.tokens_per_second), "audio", part["uri"]
        )

    def visit_document(self, part: Column) -> Column:
        pages = coalesce(part["pages"], lit(1)).cast("long")
        return make_fragment(
            lit(""), pages * self.tokens_per_page, "document", part["uri"]
        )


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format conversations as ``conv_id``, ``segment``, ``text``, ``loss_spans``, ``attachments`` and ``n_tokens``.

    ``turns_df`` has ``conv_id``, ``turn`` and ``role``. ``parts`` is each turn's array of :data:`PART_FIELDS` structs
    and defaults to a single part built from the ``text`` column. Other columns are ignored.

    ``loss_spans`` cover only the assistant's text, as zero-based code point offsets ``start`` and ``end`` (exclusive).
    ``attachments`` has the ``type``, ``uri``, expanded ``n_tokens``, ``start`` and ``end`` of each placeholder.

    ``segment`` is null unless a conversation has more than ``max_turns`` rows. Such a conversation is split into
    self-contained rows of at most that many turns, ordered by ``segment``, so no single task has to hold all of it.

    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by role and content.
    A null role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    parts = (
        array(make_content_part("text", text=col("text"))) if parts is None else parts
    )
    normalized_df = turns_df.select(
        "conv_id",
        xxhash64("conv_id").alias("conv_hash"),
        coalesce(col("turn").cast("long"), lit(2**62)).alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        parts.alias("parts"),
    )
    sorted_turns = sort_array(collect_list(F.struct(*TURN_ORDER))).alias("turns")
    grouped_df = (
        _with_segments(normalized_df, max_turns)
        .groupBy("conv_id", "segment")
        .agg(sorted_turns)
    )
    fragments = col("pieces")
    attachments = transform(
        F.filter(fragments, lambda frag: frag["attached"].isNotNull()),
        lambda frag: F.struct(
            frag["attached"].alias("type"),
            *_select_struct_fields(frag, "uri", "n_tokens", "start", "end"),
        ),
    )
    loss_fragments = F.filter(
        fragments, lambda frag: frag["is_trained"] & (frag["end"] > frag["start"])
    )
    return (
        grouped_df.withColumn(
            "pieces",
            flatten(
                transform("turns", lambda turn: _render_turn_fragments(turn, visitor))
            ),
        )
        .withColumn("pieces", _with_placeholders(fragments))
        .withColumn("pieces", _with_offsets(fragments))
        .select(
            "conv_id",
            "segment",
            array_join("pieces.markup", "").alias("text"),
            transform(
                loss_fragments,
                lambda frag: F.struct(*_select_struct_fields(frag, "start", "end")),
            ).alias("loss_spans"),
            attachments.alias("attachments"),
            aggregate(
                "pieces.n_tokens", lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_tokens"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``. Attachment placeholders are left unchanged."""
    roles, contents = (
        regexp_extract_all(text, lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        contents,
        lambda role, content: F.struct(
            unescape(role).alias("role"), unescape(content).alias("text")
        ),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return array_join(span_texts, "")


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each parsed conversation, to verify that formatting is lossless.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and ``loss_sha256`` the text in the
    loss spans. Partial SHA-256 digests cannot be merged, so unlike formatting, this check concatenates the segments.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_df = formatted_df.withColumn("turns", parse_turns(col("text"))).select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        array_join(transcript, "").alias("transcript"),
        extract_loss_text(col("text"), col("loss_spans")).alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    ordered_concat_sql = (
        "array_join(sort_array(collect_list(struct(segment, {0}))).{0}, '') AS {0}"
    )
    reassembled_df = (
        parsed_df.filter("segment IS NOT NULL")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(
                expr(ordered_concat_sql.format(name))
                for name in ("transcript", "trained")
            ),
        )
    )
    conversations_df = (
        parsed_df.filter("segment IS NULL").drop("segment").unionByName(reassembled_df)
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_segments(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``segment``. Long conversations are range-partitioned, sorted and split by position, even if turns tie."""
    long_convs_df = materialize(
        turns_df.groupBy("conv_hash").count().filter(col("count") > max_turns)
    )
    unsegmented_df = lookup_join(
        turns_df, long_convs_df, "conv_hash", "left_anti"
    ).withColumn("segment", lit(None).cast("long"))
    if long_convs_df.isEmpty():
        return unsegmented_df
    sorted_df = (
        lookup_join(turns_df, long_convs_df, "conv_hash", "left_semi")
        .withColumn("source_task", spark_partition_id())
        .repartitionByRange("conv_id", *TURN_ORDER, "source_task")
        .sortWithinPartitions("conv_id", *TURN_ORDER)
    )
    segmented_df = sorted_df.selectExpr(
        *turns_df.columns, f"monotonically_increasing_id() DIV {max_turns} AS segment"
    )
    return unsegmented_df.unionByName(materialize(segmented_df))


def _select_struct_fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]


def _render_turn_fragments(turn: Column, visitor: PartVisitor) -> Column:
    opening_tag = make_fragment(
        concat(lit("<turn "), escape(turn["role"]), lit(">")), lit(2)
    )
    content = transform(
        transform(turn["parts"], visitor.visit),
        lambda frag: frag.withField(
            "is_trained", (turn["role"] == LOSS_ROLE) & frag["attached"].isNull()
        ),
    )
    return flatten(
        array_compact(
            array(
                array(opening_tag), content, array(make_fragment(lit(TURN_END), lit(1)))
            )
        )
    )


def _running_totals(values: Column) -> Column:
    def append_total(totals: Column, value: Column) -> Column:
        return concat(
            totals, array(coalesce(try_element_at(totals, lit(-1)), lit(0)) + value)
        )

    return aggregate(values, array().cast("array<int>"), append_total)


def _with_placeholders(fragments: Column) -> Column:
    def add_placeholder(frag: Column, number: Column) -> Column:
        placeholder = concat(
            lit("<"), frag["attached"], lit(" "), number.cast("string"), lit("/>")
        )
        return frag.withField("markup", coalesce(placeholder, frag["markup"]))

    is_attachment = transform(
        fragments, lambda frag: frag["attached"].isNotNull().cast("int")
    )
    return zip_with(fragments, _running_totals(is_attachment), add_placeholder)


def _with_offsets(fragments: Column) -> Column:
    def add_offsets(frag: Column, end: Column) -> Column:
        return frag.withField("start", end - length(frag["markup"])).withField(
            "end", end
        )

    return zip_with(
        fragments,
        _running_totals(transform(fragments, lambda frag: length(frag["markup"]))),
        add_offsets,
    )
