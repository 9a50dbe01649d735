"""Corpus operations over the stored tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwise.llm.benchmark_templates import benchmark_matches
from cropwise.llm.length_buckets import pack_batches
from cropwise.llm.license_notices import NOTICES, find_license_notices
from cropwise.llm.near_duplicates import near_duplicate_classes
from cropwise.llm.page_text import extract_main_text
from cropwise.llm.quality_ratio import quality_verdicts
from cropwise.llm.repeated_passages import remove_repeated_passages
from cropwise.llm.token_alignment import align_tokens
from cropwise.llm.token_records import read_token_records, write_token_records
from cropwise.llm.toxicity_kernel import score_toxicity, train_toxicity
from cropwise.llm.warc_bundles import read_bundles, write_bundles
from cropwise.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in ``folder``, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of every document, with documents of labelled quality as the trusted target."""
    trusted = table(spark, tables_dir, "labels").where("quality = 1")
    verdicts = quality_verdicts(table(spark, tables_dir, "documents").select("doc_id", "text"), trusted)
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in seekable bundles, and read the records back."""
    path = scratch_path(spark, "page-archive")
    write_bundles(table(spark, tables_dir, "pages"), path)
    return read_bundles(spark, path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token sequences of all documents, placed in padded training batches."""
    return pack_batches(table(spark, tables_dir, "documents"), tokenizer_path())


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, and read the records back."""
    path = scratch_path(spark, "token-files")
    write_token_records(table(spark, tables_dir, "documents"), path, tokenizer_path())
    return read_token_records(spark, path)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or re-parameterised."""
    return benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the text without them."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def documents_with_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents state."""
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    return find_license_notices(table(spark, tables_dir, "documents"), notices)


def documents_in_two_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document overlap."""
    docs = table(spark, tables_dir, "documents")
    return align_tokens(docs, tokenizer_path(), tokenizer_path(file=PIECE_FILE))[0]
