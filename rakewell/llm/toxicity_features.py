"""Dense text features for the toxicity model. Word features are computed once per distinct word in a batch."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rakewell.llm.arrays import (
    EncodedWords,
    flatten,
    offsets_to_row_indices,
    reduce_rows,
    slices,
    split_words,
    unflatten,
)

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
).split()
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_TRIM_CHARACTERS = string.whitespace + string.punctuation + "¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!_.]+\pL"
_STEM_LENGTH = 4
_CONTEXT_WINDOW_WORDS = 4
_CHUNK_BYTES = 1 << 24

# A term belongs to every tier whose threshold its weight meets.
TIER_THRESHOLDS = {"weak": 0.2, "medium": 0.5, "strong": 0.8, "certain": 0.9}
_TERM_TYPES = ("word", "stem")
FEATURE_NAMES = (
    *(
        f"{term_type}_{tier}_{metric}"
        for term_type in _TERM_TYPES
        for tier in TIER_THRESHOLDS
        for metric in ("hits", "density")
    ),
    *(
        f"{term_type}_{metric}"
        for term_type in _TERM_TYPES
        for metric in ("top_weight", "mean_weight")
    ),
    "second_person_density",
    "hits_near_second_person",
    "capital_share",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscated_word_rate",
    "obfuscated_hit_rate",
    "n_words",
)


class Lexicon(NamedTuple):
    """Weighted words and stems (marked by a trailing hyphen). ``weights`` has one row per term and one column per variant."""

    terms: list[str]
    weights: np.ndarray


def extract_distinct_terms(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Yield the row indices and terms (words and stems) for each chunk of texts, deduplicated within each text."""
    for chunk in slices(flatten(texts)[1], _CHUNK_BYTES // 4):
        words = _words(texts[chunk])
        row_indices = offsets_to_row_indices(words.bounds) + chunk.start
        for terms in _normalize_and_stem(words.distinct):
            encoded_terms = pc.fill_null(terms, "").dictionary_encode()
            pairs = np.unique(
                row_indices << 32 | encoded_terms.indices.to_numpy()[words.codes],
                return_counts=True,
            )[0]
            yield pairs >> 32, pa.DictionaryArray.from_arrays(
                pairs.astype(np.int32), encoded_terms.dictionary
            )


def extract_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per text, using its lexicon variant. Empty texts get all zeros."""
    feature_matrix = np.zeros((len(texts), len(FEATURE_NAMES)))
    weights = np.vstack([lexicon.weights, np.zeros(lexicon.weights.shape[1])])
    vocabulary = pa.array(lexicon.terms, pa.string())
    for chunk in slices(flatten(texts)[1], _CHUNK_BYTES):
        words = _words(texts[chunk])
        distinct_word_features = _compute_word_features(words.distinct, vocabulary)
        for rows, codes, offsets in words.slices():
            word_features = {
                name: values[codes] for name, values in distinct_word_features.items()
            }
            word_variants = variants[chunk][rows][offsets_to_row_indices(offsets)]
            word_features |= {
                term_type: weights[word_features[term_type], word_variants]
                for term_type in _TERM_TYPES
            }
            text_features = _aggregate_word_features(word_features, offsets)
            feature_matrix[chunk][rows] = np.column_stack(
                [text_features[name] for name in FEATURE_NAMES]
            )
    return feature_matrix


def _words(texts: pa.Array) -> EncodedWords:
    def word_start_mask(data: np.ndarray) -> np.ndarray:
        is_space = data <= ord(" ")
        return np.roll(is_space, 1) & ~is_space

    words = split_words(texts, word_start_mask)
    return words._replace(distinct=words.distinct.cast(pa.string()))


def _normalize_and_stem(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return normalized words (lowercased, punctuation trimmed, leetspeak decoded) and their stems.

    The stem is null unless the normalized word is longer than ``_STEM_LENGTH``.
    """
    data, offsets = flatten(pc.utf8_trim(pc.utf8_lower(words), _TRIM_CHARACTERS))
    normalized = unflatten(
        np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8), offsets
    ).cast(pa.string())
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH), "-", ""
    )
    return normalized, pc.if_else(
        pc.greater(pc.utf8_length(normalized), _STEM_LENGTH), stems, None
    )


def _compute_word_features(
    words: pa.Array, vocabulary: pa.Array
) -> dict[str, np.ndarray]:
    normalized, stems = _normalize_and_stem(words)
    word_features = {
        "word": pc.fill_null(pc.index_in(normalized, vocabulary), len(vocabulary)),
        "stem": pc.fill_null(pc.index_in(stems, vocabulary), len(vocabulary)),
        "second_person": pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)),
        "characters": pc.utf8_length(normalized),
        "capitals": pc.count_substring_regex(words, r"\p{Lu}"),
        "shouted": pc.and_(
            pc.utf8_is_upper(words), pc.greater(pc.utf8_length(normalized), 1)
        ),
        "punctuation": pc.count_substring_regex(words, r"[[:punct:]]"),
        "exclamations": pc.count_substring(words, "!"),
        "obfuscated": pc.match_substring_regex(words, _OBFUSCATION_PATTERN),
    }
    return {
        name: values.to_numpy(zero_copy_only=False)
        for name, values in word_features.items()
    }


def _aggregate_word_features(
    word_features: dict[str, np.ndarray], offsets: np.ndarray
) -> dict[str, np.ndarray]:
    n_words = np.diff(offsets)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_rows(values, offsets)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return sum_per_text(values) / np.maximum(n_words, 1)

    is_hit = (
        np.maximum(word_features["word"], word_features["stem"])
        >= TIER_THRESHOLDS["weak"]
    )
    text_features = {
        "second_person_density": mean_per_text(word_features["second_person"]),
        "hits_near_second_person": sum_per_text(
            is_hit & _is_near_marked_word(word_features["second_person"], offsets)
        )
        / np.maximum(sum_per_text(is_hit), 1),
        "capital_share": sum_per_text(word_features["capitals"])
        / np.maximum(sum_per_text(word_features["characters"]), 1),
        "shouted_word_rate": mean_per_text(word_features["shouted"]),
        "punctuation_rate": mean_per_text(word_features["punctuation"]),
        "exclamation_rate": mean_per_text(word_features["exclamations"]),
        "obfuscated_word_rate": mean_per_text(word_features["obfuscated"]),
        "obfuscated_hit_rate": mean_per_text(is_hit & word_features["obfuscated"]),
        "n_words": n_words,
    }
    for term_type in _TERM_TYPES:
        text_features[f"{term_type}_top_weight"] = reduce_rows(
            word_features[term_type], offsets, np.maximum
        )
        text_features[f"{term_type}_mean_weight"] = mean_per_text(
            word_features[term_type]
        )
        for tier, threshold in TIER_THRESHOLDS.items():
            hits = sum_per_text(word_features[term_type] >= threshold)
            text_features |= {
                f"{term_type}_{tier}_hits": hits,
                f"{term_type}_{tier}_density": hits / np.maximum(n_words, 1),
            }
    return text_features


def _is_near_marked_word(is_marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words within ``_CONTEXT_WINDOW_WORDS`` of a marked word in the same text."""
    prefix_sums = np.concatenate([[0], np.cumsum(is_marked)])
    positions = np.arange(len(is_marked))
    row_indices = offsets_to_row_indices(offsets)
    window_starts = np.maximum(positions - _CONTEXT_WINDOW_WORDS, offsets[row_indices])
    window_ends = np.minimum(
        positions + _CONTEXT_WINDOW_WORDS + 1, offsets[row_indices + 1]
    )
    return prefix_sums[window_ends] > prefix_sums[window_starts]
