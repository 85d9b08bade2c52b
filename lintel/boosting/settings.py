"""Hyperparameters for gradient-boosted trees with squared-error loss."""

from __future__ import annotations

from dataclasses import dataclass

from lintel.operators.folds import SEED


@dataclass(frozen=True)
class Settings:
    """Gradient boosting hyperparameters.

    `min_leaf` is the minimum number of rows per leaf, and `subsample` is the fraction of rows used
    to fit each tree. A leaf's weight is G / (n + `l2`), where G is the sum of its n residuals,
    soft-thresholded by `l1`. Trees are grown to full depth and then pruned bottom-up wherever a
    split's gain is at most `min_gain`. Each feature is discretized into at most `max_bins` bins.

    With a `wave_size` of 1, every split is the best one on the exact residuals, which takes
    `max_depth` passes per tree. A larger value starts that many trees in one pass, using estimated
    residuals and rounding `subsample` to a whole percent; see `waves`.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf: int = 1
    subsample: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    min_gain: float = 0.0
    seed: int = SEED
    max_bins: int = 32
    wave_size: int = 1

    def __post_init__(self) -> None:
        checks = {
            "n_trees must be at least 1": self.n_trees >= 1,
            "learning_rate must be above 0 and at most 1": 0 < self.learning_rate <= 1,
            "max_depth must be 1 to 8": 1 <= self.max_depth <= 8,
            "min_leaf must be at least 1": self.min_leaf >= 1,
            "subsample must be 0.01 to 1": 0.01 <= self.subsample <= 1,
            "max_bins must be 2 to 4096": 2 <= self.max_bins <= 4096,
            "wave_size must be at least 1": self.wave_size >= 1,
            "l1, l2, min_gain and seed cannot be negative": (
                min(self.l1, self.l2, self.min_gain, self.seed) >= 0
            ),
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))
