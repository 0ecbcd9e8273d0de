"""Jobs that ingest, validate, clean and encode the inputs, and incrementally update stored tables."""
