"""Turn raw documents into token files for training, one stored stage after another.

Each stage takes (spark, docs, tables_dir) and works on the documents that the stage before it kept.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import contained_items
from orderlens.llm.groups import side, stored
from orderlens.llm.jaccard_join import similar_documents
from orderlens.llm.mixing import mix_documents
from orderlens.llm.queries import read
from orderlens.llm.token_files import token_file_digest, write_token_files
from orderlens.llm.toxicity import score_toxicity


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among the rejected ones; those without a doc_id stay."""
    ids = side(stored(rejected.select("doc_id").where("doc_id is not null").distinct(), "rejected"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the grammar, taught by all labels, finds toxic."""
    return without(docs, score_toxicity(docs, read(spark, tables_dir, "labels")).where("predicted = 1"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates."""
    return without(docs, similar_documents(docs, width=5, percent=80).where("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; an item of a few words drops only documents of just these words."""
    return without(docs, contained_items(docs, read(spark, tables_dir, "benchmark")).where("not brief"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    mixed = mix_documents(docs).withColumn("mix", F.explode(F.array_repeat("mix", F.col("mix.copies").cast("int"))))
    return mixed.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return what they hold for each document."""
    return token_file_digest(write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
