"""Jobs over a folder of corpus tables: each applies one operator to the whole documents table."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.byte_pairs import decode_ids, encode_texts
from ringledger.llm.decontamination import contaminated_passages
from ringledger.llm.licenses import license_notices
from ringledger.llm.ngram_model import score_texts, train_ngram_model
from ringledger.llm.packing import pack_documents
from ringledger.llm.pseudonyms import pseudonymize
from ringledger.llm.secret_scan import FORMS, find_secrets
from ringledger.llm.sharding import shard_documents
from ringledger.llm.similarity_join import similar_documents
from ringledger.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from ringledger.llm.vector_clusters import cluster_vectors

TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
#: Licence phrases that are reported word for word wherever they stand.
PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """A fixed split of documents by their id; a missing id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def ngram_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents by a model trained on six in seven of them.

    Base and model scores of the held-out documents tell how well the model does on unseen text.
    """
    docs = table(spark, tables, "documents").select("doc_id", "text", (_remainder(7) == 2).alias("held_out"))
    training = docs.where("not held_out").select(F.coalesce("text", F.lit("")).alias("text"))
    model = train_ngram_model(training)
    scored = score_texts(docs, model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens: one row for each piece."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, tables, "documents"), os.path.join(folder, TOKENIZER))


def pseudonymized_documents(spark: SparkSession, tables: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal values replaced. Without a key a new one is drawn, so only this run's
    pseudonyms agree with each other and nobody can reverse them."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return pseudonymize(docs, key or secrets.token_bytes(32))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones of four folds in five."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels").select("doc_id", "toxic").where(_remainder(5) != 0)
    model = train_toxicity(labelled_sample(docs, labels))
    scored = score_toxicity(docs, model, score_column="score")
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents, with the places of a few phrases word for word."""
    found = license_notices(table(spark, tables, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda n: n["notice"].isin(*PHRASES) & (n["errors"] == 0))
    found = found.select("doc_id", "n_words", "notices", exact.alias("exact"))
    names = lambda column: F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda n: n["label"]))), ",")
    likeness = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["notice"]))
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda n: n["word"])).alias("last_word"),
        names("exact").alias("base_labels"), names("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).cast("double").alias("score"), "notices")


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are alike by three quarters or more."""
    return similar_documents(table(spark, tables, "documents"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, whole or edited, with the passages."""
    return contaminated_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal size that keep equal texts together."""
    placed = shard_documents(table(spark, tables, "documents"), shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents: how many there are of each known form, and the spans of all."""
    found = find_secrets(table(spark, tables, "documents"), keep=["doc_id"])
    forms = [f[0] for f in FORMS]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda form: F.size(F.filter("secrets", lambda s: s["kind"] == form)).cast("long").alias(f"n_{form}")
    return found.select(
        "doc_id", *map(count, forms),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*forms))).cast("binary"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"))


def encoded_documents(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text that these decode to."""
    vocabulary = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    decoded = decode_ids(encode_texts(table(spark, tables, "documents"), vocabulary), vocabulary)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, tables: str, clusters: int = 8, size: int = 64, rounds: int = 10) -> DataFrame:
    """All usable embeddings in clusters, with the squared distance to their centroid and the sums of these.

    Vectors of another length, or with a missing or infinite component, are left out. Components are rounded
    down to 1024ths, so distances are exact; the first centroids are vectors drawn by a hash of their id.
    """
    usable = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, tables, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    draw = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")).cast("binary"), 256)
    start = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids, members = cluster_vectors(vectors, [r["vector"] for r in start], rounds)
    inertia = {r[0]: int(r[1]) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), d) for c, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.withColumnRenamed("id", "vec_id").join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
