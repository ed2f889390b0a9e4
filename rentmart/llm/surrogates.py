"""Pseudonymization of PII and secrets with format-preserving surrogate values.

Entities map one-to-one to surrogates across all documents, so the text stays natural and a model does not learn
placeholder tokens. Surrogates are derived from a secret key. Only built-in Spark functions are used, and only texts
that contain an entity are shuffled. See :mod:`rentmart.llm.entities` for the supported entity types.
"""

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from rentmart.llm.corpus import document_key, text_or_empty
from rentmart.llm.entities import (
    GIVEN_NAME,
    SURNAME,
    dispatch_by_entity_type,
    given_name_surrogate,
    interleave,
    classify_mention,
    mention_pattern,
    extract_name_parts,
)
from rentmart.operators.frames import union_all
from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import materialize

# After this many consecutive collisions, the format is considered exhausted and a slightly longer surrogate is allowed.
ATTEMPTS_PER_FORMAT = 8

ENTITY_KEY = ["kind", "identity"]


def replace_entities(docs: DataFrame, secret_key: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, ``n_entities`` and entity ``kinds`` in order of appearance.

    If ``secret_key`` is omitted, it is derived from all entities in the corpus: the output is deterministic for a given
    input, and the key is as hard to guess as the full entity set. Pass a key to keep surrogates stable across inputs,
    except for rare collisions. A digest of the key appears in Spark's query plans and event logs.

    Any part of a person's name is replaced wherever it recurs in the same document. Texts are scanned in full,
    regardless of length. Null, empty and entity-free texts are returned unchanged. Duplicate rows and rows with a null
    ID are processed like any other.
    """
    matches = regexp_extract_all(
        text_or_empty(), mention_pattern(extract_name_parts(text_or_empty())), 0
    )
    scanned = materialize(
        docs.select(
            document_key(), col("text").cast("string"), matches.alias("mentions")
        )
    )
    mentions = materialize(_parse_mentions(scanned))
    surrogates = assign_surrogates(mentions.filter("kind IS NOT NULL"), secret_key)
    replacement = concat(
        "label",
        dispatch_by_entity_type(
            lambda kind: kind.write(col("written"), col("surrogate"))
        ),
    )
    edit = struct(
        "place",
        "kind",
        when(isnull("kind"), col("mention")).otherwise(replacement).alias("written"),
    )
    person_name = when(col("kind").isin(GIVEN_NAME.name, SURNAME.name), col("mention"))
    edits = (
        lookup_join(mentions, surrogates, ENTITY_KEY)
        .select("document", edit.alias("edit"), person_name.alias("name"))
        .groupBy("document")
        .agg(
            sort_array(collect_set("edit")).alias("edits"),
            collect_set("name").alias("names"),
        )
    )
    docs_with_mentions = scanned.filter("size(mentions) > 0").drop("mentions")
    rewritten = docs_with_mentions.join(materialize(edits), "document").select(
        "document.doc_id",
        interleave(
            split("text", mention_pattern(col("names"))), col("edits.written")
        ).alias("text"),
        array_compact("edits.kind").alias("kinds"),
    )
    unchanged = scanned.filter("size(mentions) = 0").select(
        "document.doc_id", "text", array().alias("kinds")
    )
    return rewritten.unionByName(unchanged).selectExpr(
        "doc_id", "text", "size(kinds) AS n_entities", "kinds"
    )


def _parse_mentions(scanned: DataFrame) -> DataFrame:
    """Explode to one row per ``mention``, with its ``document`` and position (``place``).

    Also adds ``kind``, ``label``, ``written`` and ``identity``. These four are null for false positives, such as a
    card number with an invalid check digit.
    """
    return (
        scanned.select("document", posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", classify_mention(col("mention")))
        .withColumn(
            "label",
            dispatch_by_entity_type(
                lambda kind: regexp_extract("mention", f"^{kind.label}", 0)
            ),
        )
        .withColumn("written", substr("mention", length("label") + 1))
        .withColumn(
            "identity",
            dispatch_by_entity_type(lambda kind: kind.identify(col("written"))),
        )
    )


def assign_surrogates(mentions: DataFrame, secret_key: str | None = None) -> DataFrame:
    """Assign one ``surrogate`` per ``kind`` and ``identity``.

    The mapping allows re-identification, so it is as sensitive as the input.

    Each iteration generates a candidate for every unassigned entity. An entity is retried if its candidate collides
    with a real entity in the corpus, an assigned surrogate, or the candidate of a smaller identity. Given names are
    permuted among themselves instead.
    """
    pending = entities = materialize(mentions.select(*ENTITY_KEY).distinct())
    key_digest = hashlib.sha256(
        (_derive_key(entities) if secret_key is None else secret_key).encode()
    ).hexdigest()
    real_values = entities.filter(col("kind") != GIVEN_NAME.name).selectExpr(
        "kind", "identity AS surrogate"
    )
    candidate = _candidate_surrogate(key_digest).alias("surrogate")
    assigned = []
    for attempt in count():
        candidates = materialize(
            pending.withColumn("attempt", lit(attempt)).select(*ENTITY_KEY, candidate)
        )
        reserved = union_all([real_values, *(df.drop("identity") for df in assigned)])
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("identity").alias("identity")
        )
        assigned.append(
            materialize(deduplicated.join(reserved, ["kind", "surrogate"], "left_anti"))
        )
        if assigned[-1].count() == candidates.count():
            return union_all(assigned)
        pending = candidates.join(assigned[-1], ENTITY_KEY, "left_anti").select(
            *ENTITY_KEY
        )


def _candidate_surrogate(key_digest: str) -> Column:
    identity = col("identity")
    extra_length = expr(f"int(attempt DIV {ATTEMPTS_PER_FORMAT})")
    inner_hash = sha2(
        concat_ws("\n", lit(key_digest), "attempt", "kind", identity), 256
    )

    def generate_surrogate(seed: Column) -> Column:
        permuted_name = given_name_surrogate(identity, key_digest)
        return dispatch_by_entity_type(
            lambda kind: (
                kind.invent(identity, seed, extra_length)
                if kind.invent
                else permuted_name
            )
        )

    # Wrap the seed in a single-element array so that it is hashed once rather than once per character.
    return transform(
        array(sha2(concat(lit(key_digest), inner_hash), 256)), generate_surrogate
    )[0]


def _derive_key(entities: DataFrame) -> str:
    return str(
        tuple(
            entities.agg(
                *(bit_xor(xxhash64(lit(salt), *ENTITY_KEY)) for salt in range(4))
            ).first()
        )
    )
