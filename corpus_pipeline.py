"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus
tables. All but the last return the columns of `documents` and drop any others. See each stage's
operator for how it handles nulls, empty texts and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import corpus, toxicity
from commitlake.llm.block_naming import find_exact_duplicates
from commitlake.llm.packing import pack_documents, with_piece_texts
from commitlake.llm.queries import get_surrogate_secret, load_training_labels
from commitlake.llm.simhash import near_duplicates
from commitlake.llm.surrogates import pseudonymize
from commitlake.sources.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below the toxicity threshold, or all if none are confirmed toxic."""
    docs = corpus.select_standard_columns(docs)
    model = toxicity.train_on_labels(docs, load_training_labels(spark, sf_dir))
    scored = toxicity.with_toxicity(docs, model)
    return scored.filter(F.col("score") < toxicity.THRESHOLD).drop("score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, treating null and empty texts as equal."""
    return corpus.filter_and_deduplicate(
        docs, find_exact_duplicates(docs).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of SimHash near-duplicates."""
    return corpus.filter_and_deduplicate(docs, near_duplicates(docs).filter("kept"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates, keeping all rows and recomputing `n_chars` for changed texts."""
    pseudonymized = pseudonymize(
        corpus.select_standard_columns(docs), get_surrogate_secret(spark)
    )
    n_chars = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return corpus.select_standard_columns(pseudonymized.withColumn("n_chars", n_chars))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its text and position in a training sequence."""
    pieces = with_piece_texts(pack_documents(docs), docs)
    return pieces.select("document.doc_id", *pieces.drop("document").columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
