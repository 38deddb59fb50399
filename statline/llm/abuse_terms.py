"""Match words against a lexicon of abusive terms, and fit a lexicon from labelled data.

A *term* is a deobfuscated word or a prefix of one, written like `idio*`. Prefixes match
inflected forms and compounds that do not appear in the training data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, sign, when

from statline.llm.chunks import (
    Words,
    strings_to_bytes,
    concat_ranges,
    start_offsets,
    bytes_to_strings,
    iter_text_chunks,
)

NUM_FOLDS = 5
MAX_TERMS = 20_000

# Common English, German, French and Spanish insults, which apply even without labelled data.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb fool fuck fucking idiot imbecile jerk loser
    moron pathetic scum shit stupid trash worthless
    abschaum arschloch depp dummkopf trottel versager vollidiot
    abruti connard crétin débile imbécile ordure salaud
    basura cabrón escoria estúpido gilipollas idiota imbécil
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    u ur you you're your yours yourself
    dein deine dich dir du euch euer
    toi ton tu vos votre vous
    tus tú usted ustedes vosotros
""".split()

# Leetspeak substitutions used to evade filters.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡«»¿‘’“”„…"

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_EVIDENCE = 4.0
# Assumed fraction of a truly abusive term's occurrences that are in clean documents.
_CLEAN_SHARE = 0.03


@dataclass(frozen=True)
class Lexicon:
    """Terms scored by the log-likelihood ratio that they indicate abuse.

    `evidence` has one column per fold, fitted with that fold held out, then one fitted on all data.
    """

    terms: pa.Array
    evidence: np.ndarray

    def evidence_of(self, deobfuscated_words: pa.Array) -> np.ndarray:
        """Return each word's highest term score per `evidence` column, floored at 0."""
        scores = np.zeros((len(deobfuscated_words), NUM_FOLDS + 1), np.float32)
        word_indices, terms = extract_terms(deobfuscated_words)
        term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        np.maximum.at(
            scores, word_indices[term_ids >= 0], self.evidence[term_ids[term_ids >= 0]]
        )
        return scores


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION).cast(pa.string())


def deobfuscate_words(normalized_words: pa.Array) -> pa.Array:
    """Decode leetspeak, strip inner punctuation and collapse runs of 3+ identical characters."""
    data, lengths = strings_to_bytes(normalized_words)
    data = _LEETSPEAK_TABLE[data]
    word_indices = np.repeat(np.arange(len(lengths)), lengths)
    is_letter = _IS_LETTER[data]
    data = data[is_letter]
    word_indices = word_indices[is_letter]
    is_repeat = np.zeros(len(data) + 2, bool)
    is_repeat[2:-1] = (
        (data[1:] == data[:-1])
        & (word_indices[1:] == word_indices[:-1])
        & (data[1:] < 128)
    )
    keep_mask = ~(is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:]))
    return bytes_to_strings(
        data[keep_mask], np.bincount(word_indices[keep_mask], minlength=len(lengths))
    )


def extract_terms(deobfuscated_words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract whole-word and prefix terms, returning (source word indices, terms)."""
    lengths = pc.utf8_length(deobfuscated_words).to_numpy()
    word_indices = [np.flatnonzero(lengths >= length) for length in (1, *_STEM_LENGTHS)]
    stems = [
        pc.utf8_replace_slice(deobfuscated_words.take(indices), length, 1 << 31, "*")
        for length, indices in zip(_STEM_LENGTHS, word_indices[1:], strict=True)
    ]
    return np.concatenate(word_indices), pa.concat_arrays(
        [deobfuscated_words.take(word_indices[0]), *stems]
    )


def fit_lexicon(train_df: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Select up to `max_terms` terms that best predict `toxic`, from rows with `text` and `fold`.

    A term must occur in toxic documents in two or more folds, so duplicates alone cannot add one.
    """
    text_length = F.length("text")
    toxic_chars, total_chars = train_df.agg(
        F.sum(text_length * col("toxic")), F.sum(text_length)
    ).first()
    base_rate = ((toxic_chars or 0) + 1) / ((total_chars or 0) + 2)
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            group_ids = chunk["toxic"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy()
            terms, counts = _count_document_frequencies(
                Words.of(chunk["text"]), group_ids, len(count_cols)
            )
            yield pa.record_batch([terms, *counts], ["term", *count_cols])

    def compute_evidence(held_out_fold: int) -> Column:
        folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        num_toxic, num_clean = (
            sum(col(f"{label}_{fold}") for fold in folds)
            for label in ("toxic", "clean")
        )
        num_toxic_folds = sum(sign(f"toxic_{fold}") for fold in folds)
        toxic_weight = float(np.log((1 - _CLEAN_SHARE) / base_rate))
        clean_weight = float(np.log(_CLEAN_SHARE / (1 - base_rate)))
        return when(
            num_toxic_folds >= 2, num_toxic * toxic_weight + num_clean * clean_weight
        ).otherwise(0.0)

    schema = ", ".join(["term string", *(f"{name} bigint" for name in count_cols)])
    top_terms = (
        train_df.select("text", "toxic", "fold")
        .mapInArrow(count_documents, schema)
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            "term",
            array(*map(compute_evidence, range(NUM_FOLDS + 1))).alias("evidence"),
        )
        .filter(array_max("evidence") >= _MIN_EVIDENCE)
        .orderBy(array_max("evidence").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    evidence = np.array([row.evidence for row in top_terms], np.float32).reshape(
        -1, NUM_FOLDS + 1
    )
    return Lexicon(pa.array([row.term for row in top_terms], pa.string()), evidence)


def _count_document_frequencies(
    words: Words, group_ids: np.ndarray, num_groups: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a chunk's distinct terms and their document frequencies in each group."""
    word_indices, terms = extract_terms(
        deobfuscate_words(normalize_words(words.distinct))
    )
    encoded = terms.dictionary_encode()
    num_terms = len(encoded.dictionary)
    term_ids_by_word = encoded.indices.to_numpy()[
        np.argsort(word_indices, kind="stable")
    ]
    terms_per_word = np.bincount(word_indices, minlength=len(words.distinct))
    terms_per_token = terms_per_word[words.ids]
    token_term_ids = term_ids_by_word[
        concat_ranges(start_offsets(terms_per_word)[words.ids], terms_per_token)
    ]
    doc_term_keys = np.sort(
        np.repeat(words.owners, terms_per_token) * num_terms + token_term_ids
    )
    doc_indices, term_ids = np.divmod(
        doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], num_terms
    )
    counts = np.bincount(
        group_ids[doc_indices] * num_terms + term_ids, minlength=num_groups * num_terms
    )
    return encoded.dictionary, counts.reshape(num_groups, num_terms)
