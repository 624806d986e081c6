"""Batch jobs that compose operators into pipelines from input to stored output."""
