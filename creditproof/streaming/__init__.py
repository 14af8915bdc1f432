"""Structured Streaming jobs that incrementally update a table as new data arrives.

Each job takes its input streams and a directory for its output table and checkpoint. When restarted
with the same directory, it resumes without losing or duplicating rows.

Data can arrive arbitrarily late, so no watermark could safely evict state. State is therefore kept in
Parquet tables rather than a state store: the tables are joined in bulk, are pruned to the data relevant
to each micro-batch, and are not tied to the job's initial partition count.
"""
