"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, with all their columns.  ``run``
stores every stage's result in the folder that the cluster shares, so a lost executor costs a
part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decontamination import with_hits
from rowtide.llm.packing import packed
from rowtide.llm.quality_rules import rule_verdicts
from rowtide.llm.sanitising import sanitised
from rowtide.llm.similar_texts import similar_groups
from rowtide.session import scratch_folder
from rowtide.sources.tables import read_table


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not in ``rejected``."""
    return documents.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return without(documents, rule_verdicts(documents, read_table(spark, folder, "labels")).where("not kept"))


def different_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar texts."""
    return without(documents, similar_groups(documents).where("component_id <> doc_id"))


def clean_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without(documents, with_hits(documents, read_table(spark, folder, "benchmark"))
                   .where(F.size("hits") > 0))


def private_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts."""
    return sanitised(documents).withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("similar texts", different_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", private_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    documents = read_table(spark, folder, "documents")
    out = scratch_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{out}/{k}")
        documents = spark.read.parquet(f"{out}/{k}")
    return documents
