"""Subword tokenization with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from statline.llm.chunks import (
    strings_to_bytes,
    concat_ranges,
    start_offsets,
    bytes_to_strings,
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern that the vocabularies were trained with.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# True for UTF-8 leading bytes that are guaranteed not to start a whitespace character.
_IS_VISIBLE = np.arange(256) > 0x20
_IS_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

# BPE merging is quadratic, so longer runs without a space are encoded in chunks of this length.
_MAX_RUN_LENGTH = 4096


@dataclass(frozen=True)
class Tokenizer:
    """A tiktoken BPE tokenizer. Its vocabulary is serialized with tasks, so they need no file."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a vocabulary, defaulting to the multilingual one in `$TOKENIZER_DIR`."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "pass a vocabulary's path, or set TOKENIZER_DIR to its folder"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(Path(path).read_bytes().strip())

    @cached_property
    def end_id(self) -> int:
        """The end-of-text token id, which is the first id not used by the vocabulary."""
        return self.ranks.count(b"\n") + 1

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The encoder and decoder for single strings."""
        return tiktoken.Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ids,
            special_tokens={},
        )

    @cached_property
    def opens_word(self) -> np.ndarray:
        """A boolean mask, indexed by token id, of the tokens that start with a space."""
        return np.array(
            [token.startswith(b" ") for token in sorted(self._ids, key=self._ids.get)]
        )

    @cached_property
    def _ids(self) -> dict[bytes, int]:
        lines = map(bytes.split, self.ranks.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        return np.array([len(token) for token in sorted(self._ids, key=self._ids.get)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text.

        A space that precedes a word always starts a new token, so texts are split there and
        each distinct piece is encoded only once.
        """
        data, lengths = strings_to_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[: len(data[1:])] = (data[:-1] == ord(" ")) & _IS_VISIBLE[data[1:]]
        text_offsets = np.append(0, np.cumsum(lengths))
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = bytes_to_strings(data, np.diff(split_offsets)).dictionary_encode()
        ids, counts = self.encode_pieces(pieces.dictionary)
        return expand_piece_ids(
            ids,
            counts,
            pieces.indices.to_numpy(),
            np.diff(split_offsets.searchsorted(text_offsets)),
        )

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but optimized for many short strings, mostly space-prefixed words."""
        data, lengths = strings_to_bytes(pieces)
        starts = start_offsets(lengths)
        can_batch = (lengths > 1) & (lengths <= _MAX_RUN_LENGTH)
        can_batch[can_batch] = (data[starts[can_batch]] == ord(" ")) & _IS_VISIBLE[
            data[starts[can_batch] + 1]
        ]

        batch_text = strings_to_bytes(pieces.filter(can_batch))[0].tobytes().decode()
        batch_ids = self.encoding.encode_to_numpy(batch_text, disallowed_special=())
        ends = np.cumsum(self._byte_counts[batch_ids]).searchsorted(
            np.cumsum(lengths[can_batch])
        )
        fallback_ids = [
            self._encode_run(piece) for piece in pieces.filter(~can_batch).to_pylist()
        ]

        counts = np.zeros(len(pieces), np.int64)
        counts[can_batch] = np.diff(ends, prepend=-1)
        counts[~can_batch] = [len(token_ids) for token_ids in fallback_ids]
        ids = np.empty(counts.sum(), np.int32)
        is_batched = np.repeat(can_batch, counts)
        ids[is_batched] = batch_ids
        ids[~is_batched] = [
            token_id for token_ids in fallback_ids for token_id in token_ids
        ]
        return ids, counts

    def _encode_run(self, run: str) -> list[int]:
        chunks = (
            run[start : start + _MAX_RUN_LENGTH]
            for start in range(0, len(run), _MAX_RUN_LENGTH)
        )
        return [
            token_id
            for chunk in chunks
            for token_id in self.encoding.encode_ordinary(chunk)
        ]


def expand_piece_ids(
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    piece_indices: np.ndarray,
    piece_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids of distinct pieces into concatenated ids and a token count per text."""
    expanded_counts = token_counts[piece_indices]
    text_offsets = np.append(0, np.cumsum(expanded_counts))[
        np.append(0, np.cumsum(piece_counts))
    ]
    return token_ids[
        concat_ranges(start_offsets(token_counts)[piece_indices], expanded_counts)
    ], np.diff(text_offsets)
