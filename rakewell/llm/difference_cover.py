"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from rakewell.llm.arrays import run_start_mask

# Three symbols or ranks are packed into one 63-bit integer for comparison.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 2**_SYMBOL_BITS - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order.

    Accepts at most ``MAX_SYMBOLS`` symbols, each with a value from 1 to ``MAX_SYMBOLS``.
    """
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"At most {MAX_SYMBOLS:,} symbols are sorted at a time")
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    pairs = text[:-1] << _SYMBOL_BITS | text[1:]
    sample = _sort_sample(pairs[:-1] << _SYMBOL_BITS | text[2:], n)
    rank = np.zeros(n + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # To compare a suffix at 0 mod 3 with a sampled suffix, advance one or two symbols so that both have a sample rank.
    one_symbol_keys = text[:n] << _SYMBOL_BITS | rank[1:-1]
    two_symbol_keys = pairs[:n] << _SYMBOL_BITS | rank[2:]
    non_sample = 3 * np.argsort(one_symbol_keys[::3])
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(
            one_symbol_keys[sample.compress(is_mod1)], one_symbol_keys[non_sample]
        )
        + np.searchsorted(
            two_symbol_keys[sample.compress(~is_mod1)], two_symbol_keys[non_sample]
        )
    )
    merged = np.full(n, -1)
    merged[merge_positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _sort_sample(triples: np.ndarray, n: int) -> np.ndarray:
    """Sort the suffixes at 1 and 2 mod 3 by their leading triples, recursing on the triples' ranks to break ties."""
    # When n is 1 mod 3, include the empty suffix as a sentinel between the two halves of the reduced text.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    sample_triples = triples[sample]
    order = np.argsort(sample_triples)
    ranks = np.cumsum(run_start_mask(sample_triples[order]))
    if ranks[-1] < len(sample):
        reduced_text = np.empty_like(ranks)
        reduced_text[order] = ranks
        order = suffix_array(reduced_text)
    return sample[order[int(n % 3 == 1) :]]
