"""Corpus input tables and document key helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators.dedup import deduplicate_by_key
from commitlake.schemas import INT, LONG, STRING, record
from commitlake.sources.datasets import InputTable

documents = InputTable(
    "documents",
    record(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
)
"""Corpus documents."""

labels = InputTable("labels", record(doc_id=LONG, quality=INT, toxic=INT))
"""Binary (0 or 1) labels for a subset of the documents."""

pages = InputTable("pages", record(page_id=LONG, url=STRING, html=STRING))
"""Raw web pages."""

conversations = InputTable(
    "conversations", record(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
)
"""Chat conversations, with one row per turn."""


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build the non-null `document` key used to join results back to their input rows.

    The key combines the id with a hash of the text to distinguish rows with a null or reused id.
    Rows with the same id and text are duplicates of one document.
    """
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    # Match the nullable fields of stored keys, or joins would add a cast and an extra shuffle.
    return key.cast(record(doc_id=LONG, text_hash=LONG)).alias("document")


def select_standard_columns(df: DataFrame) -> DataFrame:
    """Select, order and cast columns to match the `documents` schema."""
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in documents.schema)
    )


def filter_and_deduplicate(df: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the standard columns of the minimum row for each `document` key in `selected_keys`."""
    deduplicated = deduplicate_by_key(
        select_standard_columns(df).select("*", document_key()), ["document"]
    )
    return deduplicated.join(selected_keys.select("document"), "document").drop(
        "document"
    )
