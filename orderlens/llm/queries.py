"""The corpus jobs over the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import contained_items
from orderlens.llm.fill_in_middle import fill_in_middle, restored_text
from orderlens.llm.filter_audit import audit_filters, check_documents
from orderlens.llm.jaccard_join import similar_documents
from orderlens.llm.language_id import held_out_languages
from orderlens.llm.line_templates import drop_recurring_lines
from orderlens.llm.mixing import mix_documents
from orderlens.llm.personal_data import personal_data_report
from orderlens.llm.repeated_passages import repeated_passages
from orderlens.llm.token_files import token_file_digest, write_token_files
from orderlens.llm.toxicity import held_out_toxicity
from orderlens.llm.vector_dedup import similar_vectors
from orderlens.llm.vector_search import nearest_vectors


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, grouped."""
    return similar_vectors(read(spark, tables_dir, "embeddings"), cosine=0.95)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles overlap by nine tenths or more, grouped."""
    return similar_documents(read(spark, tables_dir, "documents"), width=3, percent=90, differing=1)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as files of token ids, and what the files hold for each."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_digest(write_token_files(read(spark, tables_dir, "documents"), tokenizer, end_id=2))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, at one and a half times the corpus."""
    mixed = mix_documents(read(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.copies")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items of which documents hold eight tenths or more."""
    return contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with a quarter of them held out from training."""
    return held_out_languages(read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with a fifth of the labels held out from training."""
    return held_out_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    return personal_data_report(read(spark, tables_dir, "documents"))


def passages_across_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has too."""
    return repeated_passages(read(spark, tables_dir, "documents"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across them."""
    return drop_recurring_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "lines.total", "lines.dropped")


def documents_with_moved_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents for fill-in-the-middle training, half of them with the suffix first, and what restoring gives."""
    moved = fill_in_middle(read(spark, tables_dir, "documents"), seed=7, rate=100, spm=50)
    moved = moved.select("doc_id", "fim.*", restored_text()("fim.output", "fim.form").alias("restored"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def filter_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order: (A) short, (B) repetitive, (C) shouting,
    (D) marked and (E) copied texts."""
    checked = check_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    filters = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("shouting"), "D": F.col("marked"), "E": F.col("copied")}
    return audit_filters(checked, filters, F.col("lang"), F.col("good"), F.col("toxic"))
