"""Five-stage pipeline that turns raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py INPUT OUTPUT``. ``INPUT`` holds ``documents``, ``labels`` and ``benchmark``.

Each stage takes the Spark session, the previous stage's output and the input folder. All stages except the last
preserve their input columns, regardless of name, and all return an empty DataFrame for empty input. Handling of null,
empty, very long and duplicate rows is summarized here and documented in full on each stage's underlying operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rentmart.llm.corpus import read_table
from rentmart.llm.decontamination import drop_contaminated
from rentmart.llm.lines import drop_duplicate_lines
from rentmart.llm.packing import pack_documents
from rentmart.llm.rules import drop_rejected, learn_rules
from rentmart.llm.simhash import drop_near_duplicates
from rentmart.session import get_session
from rentmart.sources.scratch import resolve_output_folder, temporary_scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with quality rules learned from the labelled documents. Null and empty texts are always dropped."""
    rules = learn_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_rejected(docs, rules)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id. Rows are kept even if their text becomes empty."""
    return drop_duplicate_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into 2,048-token sequences. A null or empty text is one token."""
    return pack_documents(docs).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes to a new subfolder of ``output_dir`` named after the stage, which the next stage reads.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder of corpus tables")
    parser.add_argument("output", help="the folder that gets each stage's result")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.input, arguments.output)
