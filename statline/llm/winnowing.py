"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of `gram` tokens is hashed, and the minimum of each sliding window of `window` hashes
is kept with its position. Texts that share a passage of `gram + window - 1` tokens are guaranteed
to share a fingerprint within it, while shared passages shorter than `gram` tokens are ignored.

All operations are column expressions, so texts are fingerprinted map-side, without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from statline.llm.columns import bind, sanitize_text

GRAM, WINDOW = 4, 8

# One kana or ideograph, or a run of letters and digits.
TOKEN_PATTERN = r"(?U)[\u3040-\u9fff]|\w++"

# Restart the rolling hash after this many tokens, because each step copies the preceding hashes.
_SEGMENT_LENGTH = 16


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id` and the `fingerprints` of `text` for each row of `docs`.

    Null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces
    empty output.
    """
    return docs.select(
        "doc_id", fingerprints(col("text"), gram, window).alias("fingerprints")
    )


def fingerprints(
    text: Column, gram: int = GRAM, window: int = WINDOW, token: str = TOKEN_PATTERN
) -> Column:
    """Return a text's selected n-grams in order, as structs of `hash` and first-token `position`.

    Tokens are the matches of `token` in the lowercased text; pass `(?s).` for character n-grams.
    Ties within a window go to the rightmost hash. A text shorter than one window or one n-gram
    has a single fingerprint; a null text or one without tokens has none.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")

    def fingerprint_tokens(token_hashes: Column) -> Column:
        selected = bind(
            _rolling_ngram_hashes(token_hashes, gram),
            lambda hashes: _winnow(hashes, window),
        )
        return when(size(token_hashes) > 0, selected).otherwise(array())

    tokens = regexp_extract_all(lower(sanitize_text(text)), lit(token), 0)
    return bind(transform(tokens, lambda x: xxhash64(x)), fingerprint_tokens)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Find the positions at which two texts' fingerprints match.

    Returns each `position` in `left` whose hash also occurs in `right`, with its first position
    in `right` as `other_position`. The order of `left` is preserved.
    """

    def tag_side(entries: Column, side: int) -> Column:
        return transform(
            entries,
            lambda entry: struct(
                entry["hash"].alias("hash"),
                lit(side).alias("side"),
                entry["position"].alias("at"),
            ),
        )

    def pair_positions(sorted_entries: Column) -> Column:
        def with_first_match(entry: Column) -> Column:
            first_entry = sorted_entries[
                _find_first_hash_index(sorted_entries, entry["hash"])
            ]
            right_position = bind(
                first_entry, lambda match: when(match["side"] == 0, match["at"])
            )
            return struct(
                entry["position"].alias("position"),
                right_position.alias("other_position"),
            )

        pairs = transform(left, with_first_match)
        return F.filter(pairs, lambda pair: pair["other_position"].isNotNull())

    return bind(
        sort_array(concat(tag_side(right, 0), tag_side(left, 1))), pair_positions
    )


def _find_first_hash_index(sorted_entries: Column, target_hash: Column) -> Column:
    """Find the index of the first entry with `target_hash` using binary search."""
    strides = array(*[lit(1 << power) for power in reversed(range(30))])
    return aggregate(
        strides,
        lit(0),
        lambda index, stride: when(
            get(sorted_entries, index + stride - 1)["hash"] < target_hash,
            index + stride,
        ).otherwise(index),
    )


def _rolling_ngram_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute the rolling cyclic polynomial hash (Cohen, 1997) of every n-gram."""
    last_start = greatest(size(token_hashes) - gram, lit(0))

    def hash_ngram(start: Column) -> Column:
        values = [coalesce(get(token_hashes, start + n), lit(0)) for n in range(gram)]
        rotated = [_rotate_left(value, gram - 1 - n) for n, value in enumerate(values)]
        return reduce(lambda acc, x: acc.bitwiseXOR(x), rotated)

    def append_next_hash(hashes: Column, start: Column) -> Column:
        outgoing = _rotate_left(token_hashes[start - 1], gram)
        incoming = token_hashes[start + (gram - 1)]
        next_hash = (
            _rotate_left(element_at(hashes, -1), 1)
            .bitwiseXOR(outgoing)
            .bitwiseXOR(incoming)
        )
        return array_append(hashes, next_hash)

    def hash_segment(start: Column) -> Column:
        starts = sequence(start, least(start + (_SEGMENT_LENGTH - 1), last_start))
        return aggregate(
            F.slice(starts, 2, _SEGMENT_LENGTH),
            array(hash_ngram(start)),
            append_next_hash,
        )

    return flatten(
        transform(sequence(lit(0), last_start, lit(_SEGMENT_LENGTH)), hash_segment)
    )


def _rotate_left(value: Column, bits: int) -> Column:
    if bits % 64 == 0:
        return value
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def _winnow(hashes: Column, window: int) -> Column:
    """Find each sliding window's minimum by repeatedly merging those of two smaller windows."""

    def merge_windows(min_indices: Column, shift: Column) -> Column:
        def argmin(left: Column, right: Column) -> Column:
            return when(hashes[right] <= hashes[left], right).otherwise(left)

        return zip_with(
            min_indices, F.slice(min_indices, shift + 1, size(min_indices)), argmin
        )

    widths = [1 << power for power in range((window - 1).bit_length())]
    shifts = array(*[lit(min(width, window - width)) for width in widths]).cast(
        "array<int>"
    )
    initial_indices = sequence(lit(0), size(hashes) - 1).cast("array<int>")
    num_windows = greatest(size(hashes) - (window - 1), lit(1))
    return transform(
        array_distinct(
            F.slice(aggregate(shifts, initial_indices, merge_windows), 1, num_windows)
        ),
        lambda index: struct(hashes[index].alias("hash"), index.alias("position")),
    )
