"""Queries that run each corpus operator with default parameters on a `corpus` data directory."""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import (
    block_naming,
    corpus,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from commitlake.llm.archiving import archive_pages
from commitlake.llm.bpe import ByteBpe
from commitlake.llm.captures import assemble_captures, build_page_index
from commitlake.llm.chunk_reuse import encode_documents
from commitlake.llm.surrogates import pseudonymize
from commitlake.llm.warc import read_records
from commitlake.llm.workers import derive
from commitlake.sources.scratch import new_scratch_path

SECRET_CONFIG_KEY = "spark.commitlake.surrogates.secret"

# For demos only: this secret is public, so its surrogates are open to dictionary attacks.
DEMO_SECRET = "commitlake trial"


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality statistics and flag outliers by language and source."""
    return quality.evaluate_quality(corpus.documents(spark, data_dir)).drop("document")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = corpus.documents(spark, data_dir)
    model = toxicity.train_on_labels(documents, load_training_labels(spark, data_dir))
    return toxicity.with_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(corpus.documents(spark, data_dir)).drop("document")


def extendible_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to size-bounded shards and read back each document's shard assignment."""
    sharded_df = sharding.write_shards(
        corpus.documents(spark, data_dir), new_scratch_path(spark, "shards")
    )
    return sharded_df.select(
        "doc_id",
        "shard",
        (F.length(F.substring_index("shard", "-", 1)) - 1).alias("local_depth"),
        F.octet_length(corpus.text_or_empty()).cast("long").alias("n_bytes"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return block_naming.find_exact_duplicates(corpus.documents(spark, data_dir)).drop(
        "document"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and position assigned to each document segment."""
    segments_df = packing.pack_documents(corpus.documents(spark, data_dir))
    return segments_df.select("document.doc_id", *segments_df.drop("document").columns)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and hash the token IDs and decoded text."""
    tokenizer = ByteBpe.load()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def compute_digests(token_ids: np.ndarray) -> tuple[int, str, str]:
        payloads = (
            token_ids.astype("<u4").tobytes(),
            broadcast_tokenizer.value.decode(token_ids).encode(),
        )
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    encoded_df = encode_documents(corpus.documents(spark, data_dir), tokenizer)
    output_ddl = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return derive(encoded_df, ["token_ids"], compute_digests, output_ddl).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "reused_bytes"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the kinds of PII replaced."""
    documents = corpus.documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(documents, get_surrogate_secret(spark)).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        "replaced",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index the captures."""
    output_dir = new_scratch_path(spark, "warc")
    archive_pages(corpus.pages(spark, data_dir), output_dir)
    return build_page_index(
        assemble_captures(read_records(spark, output_dir, with_content=False))
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the quarter held out for evaluation."""
    return corpus.labels(spark, data_dir).filter(~_is_held_out())


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret, falling back to the demo secret."""
    return spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
