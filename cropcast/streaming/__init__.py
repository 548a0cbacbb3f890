"""Incremental versions of the cleaning and rollup jobs on Structured Streaming."""
