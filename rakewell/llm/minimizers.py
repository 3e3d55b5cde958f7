"""Winnowing: select the minimum rolling byte k-gram hash in each window (Schleimer, Wilkerson and Aiken, 2003)."""

from typing import NamedTuple

import numpy as np

from rakewell.llm.arrays import run_start_mask

# Keys pack a 47-bit hash (high bits) and an inverted position (low bits), so ties select the rightmost minimum hash.
_POSITION_BITS = 17
_POSITION_MASK = np.uint64(2**_POSITION_BITS - 1)
_CHUNK_SIZE = 1 << 15
MAX_SPAN = 2**_POSITION_BITS - _CHUNK_SIZE
_HASH_BASE = 0x9E3779B97F4A7C15


class Minimizers(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Positions are relative to the start of each text."""

    text: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def find_minimizers(
    data: np.ndarray, offsets: np.ndarray, gram_size: int, window_size: int
) -> Minimizers:
    """Find the minimizer of every window of ``window_size`` k-grams in the texts concatenated in ``data``.

    Selection depends only on a window's bytes, so identical windows always select the same k-gram.
    """
    span = gram_size + window_size - 1
    start, position, hashes = _window_minima(data, gram_size, window_size)
    end = np.append(start[1:], len(data))[: len(start)]
    text_index = np.searchsorted(offsets, position, "right") - 1
    origin = offsets[text_index]
    start, end = np.maximum(start, origin), np.minimum(
        end, offsets[text_index + 1] - span + 1
    )
    valid = start < end
    return Minimizers(
        *(
            field[valid]
            for field in (
                text_index,
                start - origin,
                end - start,
                position - origin,
                hashes,
            )
        )
    )


def _window_minima(data: np.ndarray, gram_size: int, window_size: int) -> np.ndarray:
    """Return a three-row array holding each minimizer's first window, position and hash."""
    span = gram_size + window_size - 1
    chunk_size = min(len(data), _CHUNK_SIZE + span - 1)
    powers = np.cumprod(np.full(chunk_size, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(chunk_size, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    inverted_positions = _POSITION_MASK - np.arange(chunk_size, dtype=np.uint64)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - span + 1, _CHUNK_SIZE):
        chunk = data[start : start + chunk_size]
        # A k-gram's polynomial hash is the difference of two prefix sums, shifted back to position 0.
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
        n_grams = len(chunk) - gram_size + 1
        hashes = mix64(
            (sums[gram_size:] - sums[:n_grams]) * inverse_powers[:n_grams]
            + np.uint64(gram_size << 8)
        )
        keys = _sliding_minimum(
            hashes & ~_POSITION_MASK | inverted_positions[:n_grams], window_size
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        selected = keys[run_starts]
        position = (~selected & _POSITION_MASK).astype(np.int64)
        results.append(
            [
                start + run_starts,
                start + position,
                (selected >> np.uint64(_POSITION_BITS)).astype(np.int64),
            ]
        )
    minima = np.concatenate(results, axis=1)
    return minima[:, run_start_mask(minima[1])]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
