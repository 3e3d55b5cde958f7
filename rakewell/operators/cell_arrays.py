"""Vectorized raking and trimming, run within a task on the cell counts of one Arrow batch of samples.

All samples in a batch are processed together as flat arrays, so thousands of small waves need only a few
NumPy calls per sweep. A sample's result is independent of the other samples in the batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

Shares = list[list[float]]


@dataclass(frozen=True)
class RakingRule:
    """Convergence criteria and weight trimming settings for raking.

    A sample converges once a sweep changes every weight by less than ``tolerance``. ``trim`` is the fraction
    of rows clipped in each tail. With multiple cycles, raking and trimming repeat until every margin is
    within ``gap_tolerance`` of its target.
    """

    max_sweeps: int = 100
    tolerance: float = 1e-8
    trim: float = 0.05
    max_cycles: int = 1
    gap_tolerance: float = 0.005

    def __post_init__(self) -> None:
        if self.max_sweeps < 1 or self.max_cycles < 1 or not 0 <= self.trim <= 0.5:
            raise ValueError(
                "Raking needs a sweep, a cycle and a trim share from 0 to 0.5"
            )


class CellBatch:
    """The non-empty cells of multiple samples, concatenated into flat arrays."""

    def __init__(self, sizes: np.ndarray, cell: np.ndarray, n: np.ndarray) -> None:
        self.sizes, self.cell, self.n = sizes, cell, n
        self.starts = np.cumsum(sizes) - sizes
        self.sample = np.repeat(np.arange(len(sizes)), sizes)
        self.rows = self.total(n)

    @classmethod
    def from_arrow(cls, cell: pa.ListArray, n: pa.ListArray) -> "CellBatch":
        return cls(
            cell.value_lengths().to_numpy(),
            cell.flatten().to_numpy(),
            n.flatten().to_numpy(),
        )

    def to_arrow(self, cell_values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(cell_values)), cell_values
        )

    def total(self, cell_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.sample, cell_values, len(self.sizes))

    def keep(self, sample_mask: np.ndarray) -> "CellBatch":
        cell_mask = sample_mask[self.sample]
        return CellBatch(
            self.sizes[sample_mask], self.cell[cell_mask], self.n[cell_mask]
        )

    def mean(self, weights: np.ndarray) -> np.ndarray:
        return self.total(self.n * weights) / self.rows

    def normalize(self, weights: np.ndarray) -> np.ndarray:
        return weights / self.mean(weights)[self.sample]

    def margin_slots(self, shares: Shares) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per variable, each cell's (sample, level) slot and each slot's target total (NaN for level 0)."""
        shape = [len(category_shares) + 1 for category_shares in shares]
        return [
            (
                self.sample * radix + level,
                np.outer(self.rows, [np.nan, *category_shares]).ravel(),
            )
            for level, radix, category_shares in zip(
                np.unravel_index(self.cell, shape), shape, shares
            )
        ]


def rake(
    batch: CellBatch,
    initial_weights: np.ndarray,
    shares: Shares,
    rule: RakingRule,
    factors: list[np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the raked weights and each sample's maximum weight change per sweep (NaN after convergence).

    ``factors`` holds one sample-by-level matrix per variable, multiplied in place by every adjustment.
    """
    weights = initial_weights.copy()
    max_changes = np.full((len(batch.sizes), rule.max_sweeps), np.nan)
    samples = np.arange(len(batch.sizes))
    cells = np.arange(len(weights))
    slots = batch.margin_slots(shares)
    for sweep in range(rule.max_sweeps):
        new_weights = weights[cells]
        for variable, (slot, targets) in enumerate(slots):
            totals = np.bincount(slot, batch.n * new_weights, len(targets))
            adjustment = np.divide(
                targets,
                totals,
                out=np.ones(len(targets)),
                where=(totals > 0) & (targets >= 0),
            )
            new_weights *= adjustment[slot]
            if factors:
                factors[variable][samples] *= adjustment.reshape(len(samples), -1)
        max_changes[samples, sweep] = np.maximum.reduceat(
            np.abs(new_weights - weights[cells]), batch.starts
        )
        weights[cells] = new_weights
        unconverged = max_changes[samples, sweep] >= rule.tolerance
        if not unconverged.any():
            break
        if not unconverged.all():
            samples = samples[unconverged]
            cells = cells[unconverged[batch.sample]]
            batch = batch.keep(unconverged)
            slots = batch.margin_slots(shares)
    return weights, max_changes


def trim(
    batch: CellBatch, raked: np.ndarray, trim_fraction: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip weights to row-level percentiles and rescale to mean 1. Return them with each sample's clip bounds."""
    weights = batch.normalize(raked)
    order = np.lexsort((weights, batch.sample))
    sorted_weights = weights[order]
    cumulative_counts = np.cumsum(batch.n[order])
    row_offsets = np.cumsum(batch.rows) - batch.rows

    def percentile(probability: float) -> np.ndarray:
        position = probability * (batch.rows - 1)
        ranks = row_offsets + [np.floor(position), np.ceil(position)]
        lower, upper = sorted_weights[
            np.searchsorted(cumulative_counts, ranks, side="right")
        ]
        return lower + (position % 1) * (upper - lower)

    low = percentile(trim_fraction)
    high = percentile(1 - trim_fraction)
    return (
        batch.normalize(np.clip(weights, low[batch.sample], high[batch.sample])),
        low,
        high,
    )


def pack_weight_factors(
    batch: CellBatch,
    factors: list[np.ndarray],
    weights: np.ndarray,
    trim_fraction: float,
) -> pa.ListArray:
    """Encode each sample's weights as a scale, two clip bounds and one factor per target category.

    A cell's weight is the scale times its category factors, clipped to the bounds. The result is null for a
    sample whose ``weights`` cannot be reconstructed this way, e.g. after a second cycle or if its factors diverged.
    """
    levels = np.unravel_index(batch.cell, [matrix.shape[1] for matrix in factors])
    with np.errstate(all="ignore"):
        raked = np.prod(
            [matrix[batch.sample, level] for matrix, level in zip(factors, levels)],
            axis=0,
        )
        _, low, high = trim(batch, raked, trim_fraction)
        rescale = 1 / batch.mean(
            np.clip(batch.normalize(raked), low[batch.sample], high[batch.sample])
        )
        trim_params = rescale * np.stack([1 / batch.mean(raked), low, high])
        scale, *bounds = trim_params[:, batch.sample]
        mismatched = ~np.isclose(
            np.clip(scale * raked, *bounds), weights, rtol=1e-13, atol=0
        )
    packed = np.hstack([trim_params.T, *(matrix[:, 1:] for matrix in factors)])
    return pa.array(
        list(packed), pa.list_(pa.float64()), mask=batch.total(mismatched) > 0
    )


def max_margin_gap(batch: CellBatch, weights: np.ndarray, shares: Shares) -> np.ndarray:
    """Return each sample's maximum absolute gap between weighted and target shares. Weights must have mean 1."""
    gaps = [
        np.abs(np.bincount(slot, batch.n * weights, len(targets)) - targets).reshape(
            len(batch.sizes), -1
        )
        for slot, targets in batch.margin_slots(shares)
    ]
    return np.nanmax(np.hstack(gaps), axis=1) / batch.rows
