"""Balanced sampling by the cube method (Deville and Tille 2004).

Inclusion probabilities are a point in the unit cube, and a sample is one of its vertices. The flight phase performs a
zero-drift random walk along directions that preserve the balancing totals, until no such direction is left. This
leaves at most as many undecided units as there are balancing constraints, and the landing phase resolves those.
"""

from __future__ import annotations

from operator import itemgetter

import numpy as np

_EPSILON = 1e-9
_LANDING_ATTEMPTS = 32


def fly(
    probabilities: np.ndarray, balanced: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, moving as many `probabilities` to 0 or 1 as the balancing constraints allow.

    The totals ``balanced @ probabilities`` and the expected value of each probability are preserved. Each step moves
    the first unit that can still move and compensates across all the others. Earlier units are therefore decided
    first, and later ones tend to be left for the landing phase.
    """
    probabilities = probabilities.astype(float)
    undecided = np.flatnonzero((probabilities > 0) & (probabilities < 1))
    while (
        direction := _find_null_space_direction(
            probabilities[undecided], balanced[:, undecided]
        )
    ) is not None:
        current = probabilities[undecided]
        to_zero = direction / current
        to_one = direction / (1 - current)
        forward = 1 / max(to_one.max(), -to_zero.min())
        backward = 1 / max(to_zero.max(), -to_one.min())
        current += direction * (
            forward if random.random() * (forward + backward) < backward else -backward
        )
        is_fractional = np.abs(current - 0.5) < 0.5 - _EPSILON
        probabilities[undecided] = np.where(is_fractional, current, current.round())
        undecided = undecided[is_fractional]
    return probabilities


def land(
    probabilities: np.ndarray, balanced: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Resolve every unit to 0 or 1, keeping the first total's error within half the mean unit size where possible.

    The error can be larger if a very large unit is decided last. Such a sample is rejected and redrawn (Fuller 2009).
    If none of the `_LANDING_ATTEMPTS` samples is within tolerance, the one with the smallest error is returned.
    """
    attempts = []
    for _ in range(_LANDING_ATTEMPTS):
        sample = _run_landing_phase(probabilities, balanced, random)
        attempts.append((abs(balanced[0] @ (sample - probabilities)), sample))
        if attempts[-1][0] <= balanced[0].mean() / 2:
            break
    return min(attempts, key=itemgetter(0))[1]


def _run_landing_phase(
    probabilities: np.ndarray, balanced: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Drop the balancing constraints from last to first, then round the remaining unit to 0 or 1."""
    for n_constraints in range(len(balanced), 0, -1):
        probabilities = fly(probabilities, balanced[:n_constraints], random)
    return probabilities.round()


def _find_null_space_direction(
    probabilities: np.ndarray, balanced: np.ndarray
) -> np.ndarray | None:
    """Return a direction that preserves every total, or None if there is none. Units closer to 0 or 1 move less."""
    weights = np.sqrt(probabilities * (1 - probabilities))
    basis = np.empty((0, len(weights)))
    for row in balanced * weights:
        residual = row - (basis @ row) @ basis
        if residual @ residual > _EPSILON**2 * (row @ row):
            residual -= (basis @ residual) @ basis
            basis = np.vstack([basis, residual / np.sqrt(residual @ residual)])
    for unit in range(len(weights) if len(weights) > len(basis) else 0):
        direction = -basis[:, unit] @ basis
        direction[unit] += 1
        if direction[unit] > _EPSILON:
            return direction * weights
    return None
