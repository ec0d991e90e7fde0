"""Assemble the records of each WARC transaction into one nested row per capture.

Records reference each other through `WARC-Concurrent-To`, and the direction varies by crawler.
Related records can appear in any order and in different files, so they are joined on record id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.archiving import PAGE_ID_FIELD
from commitlake.llm.warc import CONTENT_RECORD_TYPES, RECORD_SCHEMA
from commitlake.operators.dedup import deduplicate_by_key
from commitlake.operators.joins import skew_aware_lookup
from commitlake.sources.scratch import materialize


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per `capture_id` with its `response` and its `requests` and `metadata` arrays.

    Each response, revisit or resource record defines a capture, keyed by its record id. Request and
    metadata records are assigned to the capture the fewest links away in either direction, with
    ties broken by smallest id. A record with no path to a capture forms its own, with a null
    response. Records are deduplicated by id, and missing ids are replaced with a surrogate key.
    Other record types and columns are ignored, and empty input produces an empty result.
    """
    record_type = F.col("record_type")
    surrogate_id = F.sha2(F.to_json(F.struct(*RECORD_SCHEMA.names)), 256)
    records = records.select(*RECORD_SCHEMA.names).filter(
        record_type.isin(*CONTENT_RECORD_TYPES, "request", "metadata")
    )
    records = records.withColumn("record_id", F.coalesce("record_id", surrogate_id))
    records = materialize(records, "records")
    nested = records.select("record_id", F.struct(*RECORD_SCHEMA.names).alias("record"))
    is_content = F.col("record.record_type").isin(*CONTENT_RECORD_TYPES)

    related_records = nested.filter(~is_content).join(
        _resolve_capture_ids(records), "record_id", "left"
    )
    grouped = related_records.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(F.sort_array(F.collect_set("record")).alias("companions"))
    responses = deduplicate_by_key(nested.filter(is_content), ["record_id"])
    captures = responses.toDF("capture_id", "response").join(
        grouped, "capture_id", "full"
    )
    array_cols = _filter_related_records("request").alias(
        "requests"
    ), _filter_related_records("metadata").alias("metadata")
    return captures.select("capture_id", "response", *array_cols)


def build_page_index(captures: DataFrame) -> DataFrame:
    """Return the page id, payload size and payload digest of each capture from `archive_pages`.

    Revisits take their size and digest from the original response, and `refers_to` holds its page
    id. All three are null if that response is missing from `captures`.
    """
    metadata_text = F.array_join(F.col("metadata.payload").cast("array<string>"), "\n")
    page_id = F.regexp_extract(
        metadata_text, rf"(?m)^{PAGE_ID_FIELD}: (-?\d+)", 1
    ).try_cast("long")
    payload_cols = ("payload_bytes", "payload_digest")
    pages = captures.filter(F.col("response").isNotNull()).select(
        page_id.alias("page_id"),
        F.coalesce("response.refers_to", "capture_id").alias("holder"),
        *(f"response.{name}" for name in (*payload_cols, "record_type")),
    )
    pages = materialize(pages, "pages")
    is_revisit = F.col("record_type") == "revisit"
    responses = pages.filter(~is_revisit)
    revisits = pages.filter(is_revisit).drop(*payload_cols)

    originals = responses.select(
        "holder", F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisited = originals.join(revisits.groupBy("holder").count(), "holder")
    resolved = skew_aware_lookup(
        revisits, materialize(revisited, "originals"), ["holder"], "count", "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def _filter_related_records(record_type: str) -> Column:
    """Filter the sorted `companions` array by record type and deduplicate it by record id."""

    def should_keep(record: Column, index: Column) -> Column:
        is_duplicate = record["record_id"].eqNullSafe(
            F.get("companions", index - 1)["record_id"]
        )
        return (record["record_type"] == record_type) & ~is_duplicate

    return F.filter(F.coalesce("companions", F.array()), should_keep)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map the `record_id` of each linked request and metadata record to its `capture_id`.

    Runs a breadth-first search from the responses, one hop per pass. One pass is usually enough.
    """
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))
    is_content = F.col("record_type").isin(*CONTENT_RECORD_TYPES)
    responses = records.filter(is_content).select("record_id").distinct()
    frontier = responses.withColumn("capture_id", F.col("record_id"))
    pending = records.filter(~is_content).select("record_id")
    resolved = None
    was_pending = F.bool_or(F.isnull("capture_id"))
    while True:
        candidates = edges.join(frontier.toDF("other", "capture_id"), "other").drop(
            "other"
        )
        assignments = (
            candidates.unionByName(pending, allowMissingColumns=True)
            .groupBy("record_id")
            .agg(
                F.min("capture_id").alias("capture_id"),
                was_pending.alias("was_pending"),
            )
        )
        assignments = materialize(
            assignments.filter("was_pending").drop("was_pending"), "capture-ids"
        )
        frontier = assignments.filter(F.col("capture_id").isNotNull())
        pending = assignments.filter(F.col("capture_id").isNull()).select("record_id")
        resolved = frontier if resolved is None else resolved.union(frontier)
        if pending.isEmpty() or frontier.isEmpty():
            return resolved
