"""Vectorised text processing with NumPy inside Spark tasks, in chunks of a few megabytes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statline.llm.columns import sanitize_text
from statline.shipping import ship_package

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, which bounds a chunk's row count when texts are short.
_ROW_BYTES = 128

TextMapper = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with roughly `chunk_bytes` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes)) + 1
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            if start < stop:
                yield batch.slice(start, stop - start)


def map_text_chunks(
    df: DataFrame, mapper: TextMapper, output_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `mapper` to each chunk of texts, replacing `text` with the `output_ddl` columns."""
    ship_package(df.sparkSession)
    mapper_schema = StructType.fromDDL(output_ddl)
    fields = to_arrow_schema(mapper_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            result = mapper(chunk["text"])
            passthrough_cols = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            new_cols = {
                field.name: _to_arrow(result[field.name]).cast(field.type)
                for field in fields
            }
            yield pa.record_batch(passthrough_cols | new_cols)

    schema = StructType([*df.drop("text").schema, *mapper_schema])
    return df.withColumn("text", sanitize_text()).mapInArrow(map_batches, schema)


def _to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 2:
        return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    return pa.array(values)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and each string's byte length."""
    is_large_type = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)
    offsets = offsets[strings.offset : strings.offset + len(strings) + 1].astype(
        np.int64
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def bytes_to_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a string array from bytes and lengths. The inverse of `strings_to_bytes`."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Words:
    """A chunk's words, flattened and dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        part_counts = pc.list_value_length(parts).to_numpy()
        counts = np.add.reduceat(is_word, start_offsets(part_counts), dtype=np.int64)
        encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def window_hashes(
        self, word_hashes: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each word n-gram of size `window_size`, and the count per text.

        `word_hashes` holds one hash per distinct word. A text shorter than `window_size`, even an
        empty one, produces a single window containing all of its words.
        """
        padded_counts = np.maximum(self.counts, window_size)
        starts = start_offsets(padded_counts)
        padded = np.zeros(padded_counts.sum() + window_size, np.uint64)
        padded[concat_ranges(starts, self.counts)] = word_hashes[self.ids]
        hashes = np.zeros(len(padded) - window_size, np.uint64)
        for shift in range(window_size):
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            hashes += padded[shift : shift + len(hashes)]
        window_counts = padded_counts - window_size + 1
        return (
            splitmix64_finalize(hashes[concat_ranges(starts, window_counts)]),
            window_counts,
        )


class CharacterClass(IntEnum):
    """The character classes counted by `count_character_classes`."""

    SPACE, LETTER, CAPITAL, DIGIT, SYMBOL, EMPHASIS, PUNCTUATION = range(7)


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each `CharacterClass`, returning one row per text."""
    code_points = np.frombuffer(
        strings_to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    flat_idx = np.repeat(
        np.arange(len(texts)) * len(CharacterClass), pc.utf8_length(texts).to_numpy()
    )
    flat_idx += _character_class_table().take(code_points, mode="clip")
    return np.bincount(flat_idx, minlength=len(texts) * len(CharacterClass)).reshape(
        len(texts), -1
    )


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The last entry, an ideograph, is also used for all higher code points.
    """

    def classify(character: str) -> CharacterClass:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return CharacterClass.CAPITAL if category == "Lu" else CharacterClass.LETTER
        return (
            CharacterClass.DIGIT if category[0] == "N" else CharacterClass.PUNCTUATION
        )

    classes = np.array(
        [classify(chr(code_point)) for code_point in range(0x20001)], np.uint8
    )
    classes[list(b" \t\n\v\f\r")] = CharacterClass.SPACE
    classes[list(b"#*$%&|<>")] = CharacterClass.SYMBOL
    classes[list(b"!?")] = CharacterClass.EMPHASIS
    return classes
