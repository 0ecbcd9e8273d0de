"""Structured Streaming jobs that incrementally update cleaned logs, statistics and scores.

Each job processes the available files and returns its persisted result. Rerunning with the same ``out_dir``
resumes from the checkpoint. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep the job running.
"""
