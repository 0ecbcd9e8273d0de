"""Jobs that select features, tune and validate models, and score accounts."""
