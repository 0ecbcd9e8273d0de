"""Jobs that evaluate and blend precomputed scores."""
