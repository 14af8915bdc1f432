"""Stage checkpointing, so long-running jobs can resume without recomputing completed stages or deleting output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from creditproof.sources.tables import table_path
from creditproof.sources.workspace import exists, write_file

_COMPLETION_MARKER = "_stage_complete"


def materialize_stage(
    source: DataFrame, build: Callable[[], DataFrame], output_dir: str, name: str
) -> str:
    """Write the table ``build`` derives from the file-backed ``source``, unless already complete, and return its path.

    Partial output from an interrupted attempt is left untouched, and retries write to ``<name>_2`` and so on.
    Raises ``FileExistsError`` if a completed table was built from a different version of ``source``.
    """
    spark = source.sparkSession
    attempt = 1
    path = table_path(output_dir, name)
    while exists(spark, path) and not exists(spark, f"{path}/{_COMPLETION_MARKER}"):
        attempt += 1
        path = table_path(output_dir, f"{name}_{attempt}")
    source_marker = f"{path}/_made_from_{_source_fingerprint(source)}"
    if not exists(spark, path):
        build().write.parquet(path)
        write_file(spark, source_marker, b"")
        write_file(spark, f"{path}/{_COMPLETION_MARKER}", b"")
    elif not exists(spark, source_marker):
        raise FileExistsError(
            f"{path} was made from other input; choose a new output folder"
        )
    return path


def _source_fingerprint(source: DataFrame) -> str:
    """Hash the path, size and modification time of a table's files without reading any data columns."""
    files = source.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.hex(zeroifnull(bit_xor(xxhash64(*files.columns))))).first()[0]
