"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment of word shingles."""

import zlib

import numpy as np

from rakewell.llm.arrays import run_start_mask
from rakewell.llm.minimizers import mix64

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 1 << 14
_CELLS_PER_CHUNK = 1 << 18


def split_text(text: str) -> list[bytes]:
    """Split text into lowercase words on non-alphanumeric ASCII characters.

    A text with no words is treated as a single word, so it only matches exact duplicates.
    """
    encoded = text.lower().encode()
    return encoded.translate(_WORD_TRANSLATION_TABLE).split() or [encoded]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), "<u4", len(words))


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each window of ``shingle_size`` words, in text order. A shorter input produces one shingle."""
    n_shingles = max(1, len(word_hashes) - shingle_size + 1)
    hashes = np.ones(n_shingles, np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    return mix64(hashes)


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Label each shingle with its occurrence index so that repeated shingles become distinct."""
    if run_start_mask(np.sort(hashes)).all():
        return hashes
    order = np.argsort(hashes, kind="stable")
    positions = np.arange(len(hashes), dtype=np.uint64)
    occurrence = np.empty_like(positions)
    occurrence[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(hashes[order])
    )
    return np.where(occurrence, mix64(hashes + occurrence * _HASH_MULTIPLIER), hashes)


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each defining a permutation of the shingle hashes."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed * count))
        * _HASH_MULTIPLIER
    ) | np.uint64(1)


def compute_sketch(
    labelled_shingles: np.ndarray, multipliers: np.ndarray, n_minima: int
) -> np.ndarray:
    """Return one hash per permutation, combining its ``n_minima`` smallest labelled shingles in text order."""
    positions = np.hstack(
        [
            start
            + _argmin_k(
                multipliers[:, None]
                * labelled_shingles[start : start + _SHINGLES_PER_CHUNK],
                n_minima,
            )
            for start in range(0, len(labelled_shingles), _SHINGLES_PER_CHUNK)
        ]
    )
    if positions.shape[1] > n_minima:
        positions = np.take_along_axis(
            positions,
            _argmin_k(multipliers[:, None] * labelled_shingles[positions], n_minima),
            axis=1,
        )
    signatures = multipliers
    for sampled in labelled_shingles[np.sort(positions, axis=1).T]:
        signatures = signatures * _HASH_MULTIPLIER + sampled
    return signatures.view(np.int64)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the sequences differ by at most ``max_edits`` insertions and deletions.

    Uses Ukkonen's (1985) banded alignment. For each edit count, it tracks the furthest row reached on
    each diagonal, within the band of diagonals that can still reach the end. Memory is linear, and time
    is quadratic in the number of edits needed.
    """
    left, right = _strip_common_prefix(
        *(side[::-1] for side in _strip_common_prefix(left, right))
    )
    n = len(left)
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits or len(left) + len(right) <= max_edits:
        return abs(target_diagonal) <= max_edits
    # Distinct sentinels terminate every run of matches at the end of either sequence.
    left, right = np.append(left, np.uint64(0)), np.append(right, np.uint64(1))
    middle = max_edits + 1
    diagonals = np.arange(-middle, middle + 1)
    end_rows = np.minimum(n, n + target_diagonal - diagonals)
    furthest_rows = np.full(len(diagonals), -2)
    furthest_rows[middle + 1] = -1
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        low = middle + max(-edits, target_diagonal - remaining_edits, -n)
        high = (
            middle
            + min(edits, target_diagonal + remaining_edits, n + target_diagonal)
            + 1
        )
        # Each edit moves to an adjacent diagonal, so only alternate diagonals can advance.
        low += (low - middle - edits) % 2
        band = slice(low, high, 2)
        rows = np.maximum(
            furthest_rows[low + 1 : high + 1 : 2] + 1,
            furthest_rows[low - 1 : high - 1 : 2],
        )
        furthest_rows[band] = _extend_diagonals(
            left, right, np.minimum(rows, end_rows[band]), diagonals[band]
        )
        if furthest_rows[middle + target_diagonal] == n:
            return True
    return False


def _strip_common_prefix(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefix_length = np.append(left[: len(right)] != right[: len(left)], True).argmax()
    return left[prefix_length:], right[prefix_length:]


def _argmin_k(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values. Overwrites those values in place."""
    rows = np.arange(len(values))
    columns = np.empty((len(values), min(k, values.shape[1])), np.int64)
    for column in columns.T:
        column[:] = values.argmin(axis=1)
        values[rows, column] = 2**64 - 1
    return columns


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance ``rows`` along each diagonal to the first mismatch."""
    active = (left[rows] == right[rows + diagonals]).nonzero()[0]
    stride = 128
    while len(active):
        lookahead = rows[active, None] + np.arange(
            max(1, min(stride, _CELLS_PER_CHUNK // len(active)))
        )
        mismatches = left.take(lookahead, mode="clip") != right.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        rows[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), lookahead.shape[1]
        )
        active, stride = active[~has_mismatch], 4 * stride
    return rows
