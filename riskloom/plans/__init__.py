"""Batch jobs that chain operators from input paths to output paths. All of them are safe to rerun."""
