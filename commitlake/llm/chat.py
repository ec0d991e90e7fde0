"""Format conversations as token sequences with a loss mask, applying the template at token level.

Each role and text is encoded separately, with the template's special token ids inserted between
them. No token spans a segment boundary, so the mask can be computed exactly from the prefix sums of
the segment lengths. Control strings in the content are escaped first to prevent special token
injection, both in the token ids and in the decoded text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.bpe import ByteBpe
from commitlake.llm.corpus import text_or_empty
from commitlake.llm.workers import stream
from commitlake.sources.scratch import materialize

# Turns are bucketed by number into sections that separate tasks can format. A sequence ends with
# the turn that reaches `SEQUENCE_CHARS` characters. Typical conversations fit in one sequence.
SECTION_TURNS = 4096
SEQUENCE_CHARS = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that formats a turn as `turn_start`, role, `role_end`, text, `turn_end`.

    The loss mask covers the text of `trained_roles`, plus the closing marker if `train_turn_end` is
    set. `foreign_controls` lists markers from other templates, which are also escaped.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    foreign_controls: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
    )


class ChatCodec:
    """Encodes and decodes conversation turns using a given vocabulary and template."""

    def __init__(self, vocabulary: ByteBpe, template: ChatTemplate = ChatTemplate()):
        markers = template.turn_start, template.role_end, template.turn_end
        self.template = template
        self.vocabulary = vocabulary.reserving(markers)
        self.marker_ids = [self.vocabulary.special[marker] for marker in markers]

        controls = [*self.vocabulary.special, *template.foreign_controls]
        start_chars = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or start_chars & set(control[1:]) for control in controls
        ):
            raise ValueError(
                "no control string may hold a backslash or the start of another"
            )
        lookarounds = (
            rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in controls
        )
        start_pattern = (
            rf"([{re.escape(''.join(sorted(start_chars)))}])(?:{'|'.join(lookarounds)})"
        )
        self._control = re.compile(start_pattern)
        self._escaped = re.compile(rf"{start_pattern}\\")

    def escape(self, text: str) -> str:
        r"""Escape control strings by inserting a backslash: `<s>` -> `<\s>` -> `<\\s>`, etc."""
        return self._control.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._escaped.sub(r"\1", text)

    def assemble(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode (role, text) turns and return the token ids and loss mask."""
        start, role_end, end = ([marker] for marker in self.marker_ids)
        segments, segment_mask = [], []
        for role, text in turns:
            is_trained = role in self.template.trained_roles
            segments += [start, self._encode(role), role_end, self._encode(text), end]
            segment_mask += [
                False,
                False,
                False,
                is_trained,
                is_trained and self.template.train_turn_end,
            ]
        offsets = np.cumsum([0, *map(len, segments)])
        mask_deltas = np.bincount(offsets, np.diff([0, *segment_mask, 0]))
        return (
            np.fromiter(chain.from_iterable(segments), np.int32),
            mask_deltas.cumsum()[:-1] > 0,
        )

    def turns(self, ids: Sequence[int]) -> list[tuple[str, str]]:
        """Decode token ids from `assemble` back into (role, text) turns."""
        marker_positions = np.flatnonzero(np.isin(ids, self.marker_ids)).reshape(-1, 3)
        return [
            (
                self._decode(ids[start + 1 : role_end]),
                self._decode(ids[role_end + 1 : end]),
            )
            for start, role_end, end in marker_positions
        ]

    def trained_texts(self, ids: Sequence[int], mask: Sequence[bool]) -> list[str]:
        """Return the unescaped text of each contiguous span where the loss mask is true."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return [self._decode(ids[start:end]) for start, end in spans]

    def _encode(self, text: str) -> list[int]:
        return self.vocabulary.encode(self.escape(text))

    def _decode(self, ids: Sequence[int]) -> str:
        return self.unescape(self.vocabulary.decode(ids))


def format_conversations(turns: DataFrame, codec: ChatCodec) -> DataFrame:
    """Build `input_ids` and `loss_mask` for each `conv_id` from its `turn`, `role` and `text`.

    Most conversations produce one row. Very long ones produce one row per `section` and `part`, so
    no single task processes the whole conversation; concatenating their ids in that order gives the
    full sequence. The parts of a section are consecutive within one partition.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is treated
    as empty, duplicate rows are kept as separate turns, and rows with a null id form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    broadcast_codec = turns.sparkSession.sparkContext.broadcast(codec)
    turn_number = F.col("turn").cast("long")
    sectioned_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.call_function(
            "div", F.greatest(turn_number, F.lit(0)), F.lit(SECTION_TURNS)
        ).alias("section"),
        turn_number,
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )

    def encode_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for section_key, section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for part, part_turns in enumerate(_split_turns(section_rows)):
                yield *section_key, part, *broadcast_codec.value.assemble(part_turns)

    return stream(
        sectioned_turns.repartition("conv_id", "section").sortWithinPartitions(
            *sectioned_turns.columns
        ),
        encode_partition,
        "conv_id long, section long, part int, input_ids array<int>, loss_mask array<boolean>",
    )


def audit_formatting(turns: DataFrame, codec: ChatCodec) -> DataFrame:
    """Format conversations and compute audit metrics using only their token ids and loss masks.

    Returns, per `conv_id`: `n_turns`, the SHA-256 of all newline-terminated roles and texts, the
    length and SHA-256 of the text selected by the loss mask, and the formatted text length. Hashing
    is sequential, so all sections of a very long conversation are streamed through a single task.
    """
    broadcast_codec = turns.sparkSession.sparkContext.broadcast(codec)
    turns = turns.select("conv_id", "turn", "role", "text")
    long_conv_ids = turns.filter(F.col("turn") >= SECTION_TURNS).select(
        F.col("conv_id").alias("long_id")
    )
    long_conv_ids = materialize(long_conv_ids.distinct(), "long-conversations")
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_convs = format_conversations(
        turns.join(long_conv_ids, is_long, "left_anti"), codec
    )
    long_sections = format_conversations(
        turns.join(long_conv_ids, is_long, "left_semi"), codec
    )
    long_convs = long_sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )

    def audit_partition(sequences: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_sequences in groupby(sequences, itemgetter("conv_id")):
            yield conv_id, *_decode_and_summarize(broadcast_codec.value, conv_sequences)

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_tokens long"
    )
    return stream(short_convs, audit_partition, schema).union(
        stream(long_convs, audit_partition, schema)
    )


def _split_turns(rows: Iterable[dict]) -> Iterator[list[tuple[str, str]]]:
    turns, n_chars = [], 0
    for row in rows:
        if n_chars >= SEQUENCE_CHARS:
            yield turns
            turns, n_chars = [], 0
        turns.append((row["role"], row["text"]))
        n_chars += 1 + len(row["role"]) + len(row["text"])
    yield turns


def _decode_and_summarize(codec: ChatCodec, sequences: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for sequence in sequences:
        ids = sequence["input_ids"]
        for role, text in codec.turns(ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = "".join(codec.trained_texts(ids, sequence["loss_mask"]))
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(codec.vocabulary.decode(ids))
        n_tokens += len(ids)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )
