"""Batch jobs that combine analyses, log findings and write tables to an output directory.

Each job overwrites only its own tables, so it is safe to rerun after a failure.
"""
