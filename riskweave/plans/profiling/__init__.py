"""Jobs that profile the logs, their accounts and their attribute values."""
