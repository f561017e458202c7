"""Prepare a corpus for training: from the documents table to packed sequences, stage by stage.

Every stage takes (spark, docs, tables folder) and returns a DataFrame that is stored before the next
stage reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.components import staged
from ringledger.llm.corpus_queries import TOKENIZER, table
from ringledger.llm.decontamination import contaminated_passages
from ringledger.llm.packing import pack_documents
from ringledger.llm.secret_scan import find_secrets, redacted
from ringledger.llm.similarity_join import similar_documents
from ringledger.llm.toxicity import labelled_sample, score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are toxic more likely than not, by a model of the labelled ones."""
    labels = table(spark, tables, "labels").select("doc_id", "toxic")
    model = train_toxicity(labelled_sample(docs, labels))
    return score_toxicity(docs, model, score_column="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and repeated rows once.

    Rows without an id belong to no group and stay.
    """
    groups = similar_documents(docs).where("doc_id is not null")
    left_out = groups.groupBy("doc_id").agg(F.min(F.expr("component_id <> doc_id")).alias("other")).where("other")
    kept = docs.join(left_out.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    known = kept.where("doc_id is not null").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return known.drop("_text").unionAll(kept.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, whole or edited."""
    found = contaminated_passages(docs, table(spark, tables, "benchmark"))
    found = staged(found.select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    found = find_secrets(docs).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    changed = F.size("secrets") > 0
    return found.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is stored and read again."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), f"corpus-{name}")
    return docs
