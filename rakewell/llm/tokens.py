"""Tokenize documents and split their token ids into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rakewell.llm.arrays import (
    lengths_to_offsets,
    flatten,
    offsets_to_row_indices,
    ranges,
    slices,
    split_words,
    text_slices,
    unflatten,
)
from rakewell.llm.documents import limit_arrow_batch_size, valid_utf8_text
from rakewell.llm.worker_memory import with_memory_release

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_REMEMBERED_BYTES = 1 << 23

# The byte-level pre-tokenizer always splits between an ASCII letter and one of these characters, and before
# a space followed by non-whitespace. The last four bytes in _MAYBE_SPACE are lead bytes of Unicode spaces.
_WORD_DELIMITERS = " \n.,"
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(_WORD_DELIMITERS.encode()))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_vocabulary_path(name: str) -> str:
    """Return the path of a public vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass the file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Only documents over ``capacity`` are split, and only their first piece may be shorter. Returns
    ``doc_id``, a zero-based ``piece``, ``start``, ``length``, and ``ids`` as little-endian uint32.
    Null or empty text produces only ``end_id``. Duplicate rows and null ids are preserved, and other
    columns are dropped. The tokenizer file is read on the driver and serialized with the job.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    can_cache_words = _respects_word_boundaries(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _CachingWordEncoder(tokenizer).encode
            if can_cache_words
            else partial(_encode_full_texts, tokenizer)
        )
        for batch in batches:
            for rows, ids, offsets in encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(with_memory_release(tokenize), _PIECE_SCHEMA)


def _respects_word_boundaries(config: dict) -> bool:
    """Return True if this tokenizer's tokens never cross a boundary from ``_word_start_mask``."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_WORD_DELIMITERS)
            for token in added_tokens
        )
        and all(token["content"].isascii() for token in added_tokens)
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    mask[1:] = _IS_LETTER.take(data[:-1]) & _IS_WORD_DELIMITER.take(data[1:])
    mask[:-1] |= (data[:-1] == ord(" ")) & ~_MAYBE_SPACE.take(data[1:])
    return mask


class _CachingWordEncoder:
    """Caches token ids per distinct word, clearing the cache once its words exceed ``_REMEMBERED_BYTES``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode texts using the word cache. Equivalent to ``_encode_full_texts``."""
        words = split_words(texts, _word_start_mask)
        cache_indices = self._learn(words.distinct)
        starts = self._id_bounds[cache_indices]
        n_ids = np.diff(self._id_bounds)[cache_indices]
        for rows, codes, offsets in words.slices():
            counts = n_ids[codes]
            yield rows, self._ids[ranges(starts[codes], counts)], lengths_to_offsets(
                counts
            )[offsets]

    def _forget(self) -> None:
        self._words, self._ids, self._id_bounds = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            lengths_to_offsets([]),
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each word."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids, id_offsets = _encode_words(self._tokenizer, merged.dictionary[n_cached:])
        self._id_bounds = np.append(self._id_bounds, len(self._ids) + id_offsets[1:])
        self._words, self._ids = merged.dictionary, np.append(self._ids, ids)
        return merged.indices[n_cached:].to_numpy()


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``words`` and each word's offsets into them."""
    byte_offsets = flatten(words)[1]
    id_chunks = [np.zeros(0, np.uint32)]
    for rows in slices(byte_offsets, 1 << 12):
        chunk = words[rows].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = tokenizer.encode_batch_fast(
            [chunk], is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, np.uint32))
    ids = np.concatenate(id_chunks)
    # Byte-level tokens have one character per byte, so token lengths determine where each word's ids end.
    distinct_ids = np.flatnonzero(np.bincount(ids))
    token_lengths = np.zeros(distinct_ids.max(initial=0) + 1, np.int32)
    token_lengths[distinct_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in distinct_ids.tolist()
    ]
    return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), byte_offsets)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, concatenated token ids and per-text offsets for each chunk of texts."""
    for rows in text_slices(texts):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        yield rows, np.concatenate(ids), lengths_to_offsets(
            np.array([len(part) for part in ids])
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_ids: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-n_ids // capacity)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(n_pieces))
    piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
    ends = n_ids[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": unflatten(
                ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(lengths)
            ),
        }
    )
