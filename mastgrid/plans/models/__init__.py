"""Model-based estimates. All predictions are out-of-sample."""
