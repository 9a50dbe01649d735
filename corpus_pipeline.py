"""The training corpus from raw documents to packed batches, one stage after the other.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. Its result is written and read again before the
next stage, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwise.llm.benchmark_templates import benchmark_matches
from cropwise.llm.jobs import table, tokenizer_path
from cropwise.llm.length_buckets import pack_batches
from cropwise.llm.near_duplicates import near_duplicate_classes
from cropwise.llm.quality_ratio import quality_verdicts
from cropwise.llm.repeated_passages import remove_repeated_passages
from cropwise.llm.scratch import Scratch


def packed_columns(docs: DataFrame) -> DataFrame:
    """doc_id and text, and all other columns in one, so that their names clash with none that a stage adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias(""), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def unpacked_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``packed_columns`` packed, in their order."""
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = table(spark, tables_dir, "labels").where("quality = 1")
    return unpacked_columns(quality_verdicts(packed_columns(docs), trusted).where("kept"), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and rows without doc_id."""
    dropped = near_duplicate_classes(docs.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur in several places; texts without any stay as they are. A column n_chars follows the text."""
    cut = remove_repeated_passages(packed_columns(docs))
    cut = unpacked_columns(cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))), docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = benchmark_matches(docs.select("doc_id", "text"), table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the token sequences of all documents in training batches."""
    return pack_batches(docs, tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("benchmark items", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, tables_dir), f"stage{number}")
    return docs
