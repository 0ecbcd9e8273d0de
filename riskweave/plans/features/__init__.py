"""Jobs that build account-, value- and event-level features from the logs."""
