"""Jobs over a folder of tables, one for each operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    archive,
    byte_bpe,
    centroids,
    exact_search,
    languages,
    licenses,
    mixing,
    phrases,
    repeats,
    routed_search,
    simhash,
    token_files,
    toxicity,
)
from marquee.session import fresh_location


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no classifier may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand anywhere else."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their coverage and place."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector."""
    return exact_search.exact_top_k(table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out labels."""
    documents = table(spark, data_dir, "documents")
    learned = toxicity.learn(documents, table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return toxicity.toxicity(documents, learned).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files and summarise what they hold."""
    folder = fresh_location(spark, "token-files")
    files = token_files.write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder, files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by rotating weights takes of every document."""
    documents = table(spark, data_dir, "documents")
    mixed = mixing.mix(documents, mixing.rotating_weights(documents))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and summarise its records."""
    folder = fresh_location(spark, "archive")
    archive.write_archive(table(spark, data_dir, "pages"), folder)
    return archive.read_records(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        archive.sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def byte_bpe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with a byte-level BPE vocabulary."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector."""
    return routed_search.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, k=20)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 tightest collocations of every language of the corpus."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned without a held-out third."""
    documents = table(spark, data_dir, "documents")
    own_third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = languages.predict_languages(documents, languages.learn(documents, ~own_third))
    return found.select("doc_id", own_third.alias("held_out"), "lang_pred", "score")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector, with the distances summed per cluster and over all."""
    found = centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.any_value("centroid").cast("array<string>"), ",").cast("binary"), 256)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), digest.alias("centroid_sha256"))
    inertia = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    return found.join(F.broadcast(sums.crossJoin(inertia)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
