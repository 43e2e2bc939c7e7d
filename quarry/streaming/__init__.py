"""Incremental runs: the batch jobs over newly landed files, one bounded step per run."""
