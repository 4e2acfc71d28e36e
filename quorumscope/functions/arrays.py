"""NumPy counterparts of column expressions, for the few steps that run in Python tasks."""

import numpy as np


def round_exact(values: np.ndarray, places: int = 2) -> np.ndarray:
    """Round half-even on the exact binary value, like ``numbers.round_exact``."""
    scale = 10**places
    scaled = values * scale
    nearest = np.rint(scaled)
    rounded = nearest / scale
    # The scaled value is unreliable at a rounding tie or beyond float64's exact integer range.
    needs_fallback = (np.abs(scaled - nearest) == 0.5) | (np.abs(scaled) >= 2.0**53)
    rounded[needs_fallback] = [
        round(value, places) for value in values[needs_fallback].tolist()
    ]
    return rounded


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
