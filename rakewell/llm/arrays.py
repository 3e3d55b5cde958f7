"""NumPy views of Arrow batches for vectorized text processing in bounded memory."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def slices(
        self, max_words: int = 1 << 17
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, codes, zero-based offsets) for chunks of about ``max_words`` words, never splitting a text."""
        for rows in slices(self.bounds, max_words):
            offsets = self.bounds[rows.start : rows.stop + 1]
            yield rows, self.codes[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row's values with ``operation``, returning 0 for empty rows."""
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    reduced[nonempty_rows] = operation.reduceat(
        values, offsets[nonempty_rows], dtype=np.float64
    )
    return reduced


def slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_elements`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return slices(flatten(texts)[1], SLICE_BYTES)


def split_words(
    texts: pa.Array, mark_word_starts: Callable[[np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split texts at the bytes flagged by ``mark_word_starts``.

    The words are dictionary-encoded so that each distinct word only needs to be processed once.
    """
    words, counts = [], [np.zeros(0, np.int64)]
    for rows in text_slices(texts):
        data, text_offsets = flatten(texts[rows])
        is_boundary = np.append(mark_word_starts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words.append(unflatten(data, word_offsets))
        counts.append(np.diff(np.searchsorted(word_offsets, text_offsets)))
    encoded = pa.chunked_array(words, pa.binary()).dictionary_encode().combine_chunks()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(counts)),
    )
