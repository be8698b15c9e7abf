"""The last step of sales attribution: solve a brand's normal equations, a small system with one row per platform."""

import numpy as np
import pandas as pd

FIT_SCHEMA = "brand_family string, platform string, carry_over double, half_saturation double, max_lift double"

# Ridge penalty: shrinks lifts towards 0 as if each platform had this many extra fully saturated weeks with no effect.
PRIOR_WEEKS = 1.0


def solve_nonnegative_ridge(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve non-negative ridge regression with the Lawson-Hanson active-set method.

    Every step solves a linear system exactly, so collinear platforms don't slow convergence.
    """
    ridge_gram = gram + PRIOR_WEEKS * np.eye(len(moments))
    lifts = np.zeros(len(moments))
    free_mask = np.zeros(len(moments), bool)
    seen_masks = set()
    # In exact arithmetic no set of free coefficients repeats, so a repeat means only rounding error is left.
    while (
        neg_gradient := np.where(free_mask, 0, moments - ridge_gram @ lifts)
    ).max() > 0 and free_mask.tobytes() not in seen_masks:
        seen_masks.add(free_mask.tobytes())
        free_mask[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(moments))
            candidate[free_mask] = np.linalg.solve(
                ridge_gram[np.ix_(free_mask, free_mask)], moments[free_mask]
            )
            negative_indices = np.flatnonzero(candidate < 0)
            if not len(negative_indices):
                break
            step_sizes = lifts[negative_indices] / (
                lifts[negative_indices] - candidate[negative_indices]
            )
            lifts = (lifts + step_sizes.min() * (candidate - lifts)).clip(min=0)
            free_mask[negative_indices[step_sizes.argmin()]] = False
        lifts = candidate
    return lifts


def fit_brand(sums: pd.DataFrame) -> pd.DataFrame:
    """Return each platform's lift under the response curve that best fits the brand's incremental sales."""
    fits = []
    for (carry_over, half_saturation), curve_stats in sums.groupby(
        ["carry_over", "half_saturation"]
    ):
        gram = curve_stats.pivot(
            index="platform", columns="other", values="overlap"
        ).fillna(0.0)
        moments = (
            curve_stats[curve_stats.platform == curve_stats.other]
            .set_index("platform")
            .moment[gram.index]
            .to_numpy()
        )
        lifts = solve_nonnegative_ridge(gram.to_numpy(), moments)
        fits.append(
            (round(lifts @ moments, 9), carry_over, half_saturation, gram.index, lifts)
        )
    _, carry_over, half_saturation, platforms, lifts = max(fits, key=lambda fit: fit[0])
    return pd.DataFrame(
        {
            "brand_family": sums.brand_family.iloc[0],
            "platform": platforms,
            "carry_over": carry_over,
            "half_saturation": half_saturation,
            "max_lift": lifts,
        }
    )
