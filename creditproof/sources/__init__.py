"""Data I/O: declared schemas, Parquet tables, text extracts, checkpoints and the validation report."""
