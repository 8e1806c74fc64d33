"""Each text operator applied to whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import decode_tokens, encode_texts
from tillroll.llm.centroids import cluster_vectors
from tillroll.llm.credentials import find_secrets, span_list, strong_spans
from tillroll.llm.decontamination import contamination
from tillroll.llm.language_id import identify, train
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_rules import fit_quality_rules, judge_quality
from tillroll.llm.shingle_join import link_similar
from tillroll.llm.token_blocks import read_tokens, write_tokens
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.url_templates import UrlRule, judge_urls
from tillroll.workspace import checkpoint_dir

#: Tokens that a training example may have.
TOKEN_LIMIT = 512
#: Hosts and paths whose pages are always or never taken.
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the smallest document that they reach by near-duplicate links."""
    return link_similar(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their text statistics and whether the learned quality rules keep them."""
    docs = table(spark, data_dir, "documents")
    rules = fit_quality_rules(docs, table(spark, data_dir, "labels"))
    return judge_quality(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the words and items of the benchmark that occur in them."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents encoded with a byte-level vocabulary for many languages and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    decoded = decode_tokens(encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the limit for one training example."""
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_file(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the tokens of all documents to a block file in the shared checkpoint folder and read them back."""
    path = f"{checkpoint_dir(spark)}/token-blocks-{uuid.uuid4().hex}"
    write_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path, end_id)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the places of the secrets and linked credential parts in them."""
    strong = strong_spans(F.col("spans"))
    number = lambda kind: F.size(F.filter(strong, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(span_list(strong), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, predicted by models that never saw a quarter of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train(docs, ~held_out)
    return identify(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with the rule that fits their URL and whether to take them."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with their cluster, how closely it and all clusters hold together, and a digest of its centroid."""
    order = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    found, centroids = cluster_vectors(table(spark, data_dir, "embeddings"), order)
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # a row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    described = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    clusters = spark.createDataFrame(described, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
