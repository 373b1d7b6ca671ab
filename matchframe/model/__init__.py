"""Draw prediction model: boosted trees, calibration and evaluation."""
