"""Per-account feature families, assembled into matrices for model training."""
