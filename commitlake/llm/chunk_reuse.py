"""Corpus tokenization that encodes chunks shared between documents only once.

Content-defined chunking uses a rolling hash of the last few bytes to pick boundaries, so a passage
splits into the same chunks regardless of its offset. Each duplicate chunk is encoded from one owner
document, and its token ids are reused for all other occurrences. A boundary can fall inside a word,
so each document then repairs the tokenization at its chunk boundaries.
"""

import hashlib
from functools import partial

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.bpe import ByteBpe
from commitlake.llm.corpus import document_key, text_or_empty
from commitlake.llm.workers import derive
from commitlake.operators.joins import skew_aware_lookup
from commitlake.sources.scratch import materialize

CHUNK_BYTES = 1024

# Salting: a chunk's token ids are replicated so that each copy serves about this many occurrences.
USES_PER_COPY = 256

# Gear hash lookup table: one fixed random number per byte value.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")


def encode_documents(
    documents: DataFrame, tokenizer: ByteBpe, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize each row's text and return `doc_id`, `token_ids` and `reused_bytes`.

    The token ids are identical to those of the unchunked text for any target chunk size. Null text
    is treated as empty and yields no tokens. Duplicate rows are preserved, `doc_id` may be null,
    other columns are ignored, and empty input produces empty output.

    Texts are scanned twice and shuffled once, in compressed form. There is no limit on the number
    of shared chunks reused, and they are never broadcast.
    """
    bpe = documents.sparkSession.sparkContext.broadcast(tokenizer)
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    chunked = derive(
        texts,
        ["text"],
        partial(_hash_chunks, chunk_bytes),
        "chunks array<struct<digest binary, start int, end int>>",
    )
    occurrences = materialize(chunked, "chunks").select("document", F.inline("chunks"))
    shared_chunks = occurrences.groupBy("digest").agg(
        F.count("*").alias("uses"),
        F.min(F.struct("document", "start", "end")).alias("owner"),
    )
    shared_chunks = materialize(
        shared_chunks.filter(F.col("uses") > 1), "shared-chunks"
    )

    compressed = derive(
        texts, ["text"], lambda text: (zstandard.compress(text),), "packed binary"
    )
    reused = _collect_reused_chunks(
        occurrences,
        shared_chunks,
        _encode_shared_chunks(compressed, shared_chunks, bpe),
    )
    encoded = derive(
        compressed.join(reused, "document", "left"),
        ["packed", "reused"],
        partial(_assemble_token_ids, bpe),
        "token_ids array<int>, reused_bytes long",
    )
    return encoded.select("document.doc_id", "token_ids", "reused_bytes")


def decode_documents(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return `doc_id` and the decoded `text` for each row. Null `token_ids` decode to empty text."""
    bpe = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    df = encoded.select("doc_id", F.coalesce("token_ids", F.array()).alias("token_ids"))
    return derive(
        df, ["token_ids"], lambda ids: (bpe.value.decode(ids),), "text string"
    )


def find_chunk_boundaries(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Return chunk end offsets on UTF-8 character boundaries, using a gear hash over 32 bytes."""
    data = np.frombuffer(text, np.uint8)
    hashes = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8, 16):
        hashes[span:] += hashes[:-span] << span
    min_bytes = chunk_bytes // 4
    ends = [0]
    for offset in np.flatnonzero(
        hashes <= 0xFFFFFFFF // (chunk_bytes - min_bytes)
    ).tolist():
        if offset - ends[-1] > min_bytes and text[offset] & 0xC0 != 0x80:
            ends.append(offset)
    return [*ends[1:], len(text)] if text else []


def _hash_chunks(chunk_bytes: int, text: bytes) -> tuple[list[tuple[bytes, int, int]]]:
    ends = find_chunk_boundaries(text, chunk_bytes)
    spans = zip([0, *ends], ends)
    return (
        [
            (hashlib.sha256(text[start:end]).digest()[:16], start, end)
            for start, end in spans
        ],
    )


def _encode_shared_chunks(
    packed: DataFrame, shared_chunks: DataFrame, bpe: Broadcast
) -> DataFrame:
    """Encode each shared chunk from its owner document and return `digest`, `uses` and `ids`."""
    chunk = F.struct("digest", "uses", "owner.start", "owner.end")
    chunks_by_owner = shared_chunks.groupBy("owner.document").agg(
        F.collect_list(chunk).alias("owned")
    )

    def encode(packed: bytes, chunks: list[dict]) -> tuple[list[dict]]:
        text = zstandard.decompress(packed)
        dtype = _get_token_id_dtype(bpe.value)
        token_ids = (
            bpe.value.encode(text[chunk["start"] : chunk["end"]].decode())
            for chunk in chunks
        )
        return (
            [
                c | {"ids": np.array(ids, dtype).tobytes()}
                for c, ids in zip(chunks, token_ids)
            ],
        )

    output_schema = "chunks array<struct<digest binary, uses long, ids binary>>"
    encoded = derive(
        packed.join(chunks_by_owner, "document"),
        ["packed", "owned"],
        encode,
        output_schema,
    )
    return encoded.select(F.inline("chunks"))


def _collect_reused_chunks(
    occurrences: DataFrame, shared_chunks: DataFrame, encoded: DataFrame
) -> DataFrame:
    """Collect the `reused` chunks (`start`, `end`, `ids`) of each `document`, sorted by offset."""
    n_salts = F.ceil(F.col("uses") / USES_PER_COPY)
    join_keys = ["digest", "copy"]
    replicated = encoded.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = skew_aware_lookup(
        occurrences, shared_chunks.drop("owner"), ["digest"], "uses"
    ).withColumn("copy", F.pmod(F.xxhash64("document", "start"), n_salts))
    joined = salted.distinct().join(
        replicated.select(*join_keys, "ids").dropDuplicates(join_keys), join_keys
    )
    reused = F.sort_array(F.collect_list(F.struct("start", "end", "ids")))
    return joined.groupBy("document").agg(reused.alias("reused"))


def _assemble_token_ids(
    bpe: Broadcast, packed: bytes, reused: list[dict] | None
) -> tuple[list[int], int]:
    """Build a document's token ids from its reused chunks, encoding the gaps between them."""
    text = zstandard.decompress(packed)
    tokenizer = bpe.value
    parts, position, reused_bytes = [], 0, 0
    for chunk in reused or ():
        if position < chunk["start"]:
            parts.append(tokenizer.encode(text[position : chunk["start"]].decode()))
        parts.append(
            np.frombuffer(chunk["ids"], _get_token_id_dtype(tokenizer)).tolist()
        )
        position = chunk["end"]
        reused_bytes += position - chunk["start"]
    return (
        tokenizer.join([*parts, tokenizer.encode(text[position:].decode())]),
        reused_bytes,
    )


def _get_token_id_dtype(tokenizer: ByteBpe) -> np.dtype:
    return np.min_scalar_type(len(tokenizer.tokens))
