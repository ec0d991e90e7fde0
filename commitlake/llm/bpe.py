"""Pretrained byte-level BPE tokenizer, with boundary repair for text encoded in chunks."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenization pattern. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s"
)

# Initial number of tokens to re-encode on each side of a chunk boundary.
INITIAL_WINDOW_SIZE = 8

# The pattern's lookahead overflows tiktoken's stack on a million whitespace characters. The last
# character of a whitespace run starts a new pre-token anyway, so long texts are split there first.
_LONG_WHITESPACE_THRESHOLD = 100_000
_LONG_WHITESPACE_SPLIT_PATTERN = regex.compile(
    rf"(?=\s\S)(?<=\s{{{_LONG_WHITESPACE_THRESHOLD}}})"
)

_ASCII_WHITESPACE = frozenset(b" \t\n\v\f\r")
_WHITESPACE_FINAL_BYTES = frozenset(
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
)


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE vocabulary: token bytes by id, in merge order, and the `special` token ids."""

    tokens: Sequence[bytes]
    special: Mapping[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a `tokenizers` JSON file, by default from the `TOKENIZER_DIR` directory."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_bytes())
        _check_supported(config)
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        # The file stores printable bytes as is and maps the rest to code points from U+0100 up.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        byte_decoder = dict(
            enumerate(sorted(set(range(0x100)) - printable), start=0x100)
        )
        vocab_items = config["model"]["vocab"].items()
        tokens = {
            token_id: text.translate(byte_decoder).encode("latin-1")
            for text, token_id in vocab_items
        }
        tokens |= {token_id: text.encode() for text, token_id in special.items()}
        return cls([tokens[token_id] for token_id in range(len(tokens))], special)

    def reserving(self, special_tokens: Iterable[str]) -> "ByteBpe":
        """Return a copy of the vocabulary with any missing special tokens added."""
        new_tokens = [
            token
            for token in dict.fromkeys(special_tokens)
            if token not in self.special
        ]
        ids = {
            token: token_id
            for token_id, token in enumerate(new_tokens, len(self.tokens))
        }
        return ByteBpe(
            [*self.tokens, *map(str.encode, new_tokens)], {**self.special, **ids}
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, mapping special tokens to their reserved ids."""
        if len(text) < _LONG_WHITESPACE_THRESHOLD:
            return self._engine.encode(text, allowed_special="all")
        parts = _LONG_WHITESPACE_SPLIT_PATTERN.split(text)
        return [
            *chain.from_iterable(
                self._engine.encode(p, allowed_special="all") for p in parts
            )
        ]

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids, including special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        if isinstance(ids, list):
            return self._engine.decode(ids)
        tokens = self._table.take(np.asarray(ids, np.int64))
        return str(
            memoryview(tokens.buffers()[2])[: tokens.total_values_length],
            "utf-8",
            "replace",
        )

    def join(self, chunks: Sequence[list[int]]) -> list[int]:
        """Merge separately encoded chunks into the token ids of the full text."""
        ids = [*chain.from_iterable(chunks)]
        merged, position = [], 0
        for boundary in accumulate(map(len, chunks)):
            if position < boundary < len(ids):
                merged += ids[position:boundary]
                position = self._mend(merged, ids, boundary)
        return merged + ids[position:]

    def _mend(self, merged: list[int], ids: list[int], boundary: int) -> int:
        """Re-encode across `boundary`, update `merged` in place and return the next index in `ids`.

        The window around the boundary doubles until the new ids match the old ones from each edge
        of the window through a word boundary. Pre-tokens never cross a word boundary, and its two
        sides are encoded independently, so the result is exact.
        """
        window_size = INITIAL_WINDOW_SIZE
        while True:
            start = self._character_start(merged, len(merged) - window_size)
            end = max(self._character_start(ids, boundary + window_size), boundary)
            left, right = merged[start:], ids[boundary:end]
            reencoded = self.encode(self.decode(left + right))
            prefix = os.path.commonprefix([left, reencoded])
            suffix = os.path.commonprefix([right[::-1], reencoded[::-1]])[::-1]
            stable_suffix_len = self._from_word_start(suffix)
            if (start == 0 or self._from_word_start(prefix)) and (
                stable_suffix_len or end == len(ids)
            ):
                merged[start:] = reencoded[: len(reencoded) - stable_suffix_len]
                return end - stable_suffix_len
            window_size *= 2

    def _character_start(self, ids: list[int], index: int) -> int:
        """Return the nearest token index at or before `index` on a UTF-8 character boundary."""
        index = max(0, min(index, len(ids)))
        while 0 < index < len(ids) and self.tokens[ids[index]][0] & 0xC0 == 0x80:
            index -= 1
        return index

    def _from_word_start(self, ids: list[int]) -> int:
        """Count the tokens after the first word boundary (non-whitespace followed by whitespace)."""
        for index in range(1, len(ids)):
            prev_byte = self.tokens[ids[index - 1]][-1]
            next_byte = self.tokens[ids[index]][0]
            if (
                next_byte in _ASCII_WHITESPACE
                and prev_byte not in _WHITESPACE_FINAL_BYTES
            ):
                return len(ids) - index
        return 0

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.tokens)
            if rank not in special_ids
        }
        return tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=dict(self.special),
        )

    @cached_property
    def _table(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    def __reduce__(self):
        return ByteBpe, (self.tokens, self.special)


def _check_supported(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE with the usual split and no normalizer is supported"
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(
            "the ids of the vocabulary must follow the order of its merges"
        )
