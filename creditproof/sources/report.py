"""Validation report I/O: one directory per report group, one table per sheet, and a manifest that lists them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditproof.session import run_in_parallel
from creditproof.sources.tables import table_path, write_table
from creditproof.sources.workspace import exists

log = logging.getLogger(__name__)

EXPORTED = "EXPORTED"
EMPTY = "EMPTY"
MISSING = "MISSING"

# Read/write options by sheet format. CSV is for spreadsheets; its options preserve whitespace and empty strings.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": "#N/A",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "report_group string, sheet string, n_rows bigint, status string, columns string"
)


class Sheet(NamedTuple):
    """A report sheet's group, name and source result table."""

    group: str
    name: str
    table: str


# The layout of the report.
SHEETS = (
    Sheet("01_PD_Discrimination", "Overall_AUC", "pd_auc_overall"),
    Sheet("01_PD_Discrimination", "AUC_By_Segment", "pd_auc_by_segment"),
    Sheet("02_PD_Calibration", "Deciles", "pd_calibration_deciles"),
    Sheet("02_PD_Calibration", "Overall", "pd_calibration_overall"),
    Sheet("02_PD_Calibration", "By_Segment", "pd_calibration_by_segment"),
    Sheet("03_LGD_Validation", "Overall", "lgd_accuracy_overall"),
    Sheet("03_LGD_Validation", "By_Segment", "lgd_accuracy_by_segment"),
    Sheet("03_LGD_Validation", "Recovery_Horizon", "lgd_backtest_horizon"),
    Sheet("03_LGD_Validation", "Stress_Test", "lgd_stress_test"),
    Sheet("03_LGD_Validation", "By_Year", "lgd_by_year"),
    Sheet("04_Validation_Findings", "Findings_Log", "findings"),
    Sheet("05_PSI_Stability", "PSI_Summary", "pd_psi_summary"),
    Sheet("06_EAD_CCF_Validation", "CCF_Overall", "ccf_accuracy"),
    Sheet("06_EAD_CCF_Validation", "CCF_By_Segment", "ccf_by_segment"),
    Sheet("06_EAD_CCF_Validation", "EAD_Accuracy", "ead_accuracy"),
    Sheet("07_Override_Analysis", "Summary", "pd_override_summary"),
    Sheet("07_Override_Analysis", "Direction", "pd_override_direction"),
)

# Supplementary Parquet tables written to the report root. The stored manifest lists them with an empty group.
ANNEXES = tuple(
    Sheet("", name, name)
    for name in ("findings", "dq_report", "dq_record_summary", "executive_summary")
)


@dataclass(frozen=True)
class Report:
    """Reader and writer for the report in ``folder``, with sheets stored in one of the ``FORMATS``."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if not self.folder or not str(self.folder).strip():
            raise ValueError("The output folder of the report is not set")
        if self.file_format not in FORMATS:
            raise ValueError(
                f"Unknown format {self.file_format!r}; choose one of {', '.join(FORMATS)}"
            )

    def write(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Export the result ``tables`` to their sheets and annexes, and return the sheet manifest.

        A sheet whose table is absent (MISSING) or has no rows (EMPTY) is skipped with a warning. Any existing
        manifest is truncated first and the new one is written last, so an interrupted run cannot expose stale
        data as current. The tables are counted before they are written, so they should be materialized.
        """
        if exists(self.spark, table_path(self.folder, _MANIFEST)):
            write_table(
                self.spark.createDataFrame([], _MANIFEST_SCHEMA).limit(0),
                self.folder,
                _MANIFEST,
            )
        exports = [
            partial(self._export, sheet, tables.get(sheet.table)) for sheet in SHEETS
        ]
        exports += [
            partial(self._annex, annex, tables.get(annex.table)) for annex in ANNEXES
        ]
        manifest = self.spark.createDataFrame(
            pa.Table.from_pylist(run_in_parallel(self.spark, exports)), _MANIFEST_SCHEMA
        )
        return (
            write_table(manifest.coalesce(1), self.folder, _MANIFEST)
            .filter("report_group != ''")
            .drop("columns")
        )

    def read(self, group: str, name: str) -> DataFrame:
        """Read a sheet or annex. Raise ``LookupError`` if the latest run did not export it, even if an earlier one did."""
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            table_path(self.folder, _MANIFEST)
        )
        entry = manifest.filter(
            (col("report_group") == group) & (col("sheet") == name)
        ).first()
        if entry is None or entry.status != EXPORTED:
            raise LookupError(
                f"The latest report in {self.folder} has no sheet {group}/{name}"
            )
        if not group:
            return self.spark.read.parquet(table_path(self.folder, name))
        reader = self.spark.read.schema(entry.columns).options(
            **FORMATS[self.file_format]
        )
        return reader.load(self._path(group, name), self.file_format)

    def _export(self, sheet: Sheet, df: DataFrame | None) -> dict[str, object]:
        entry = _manifest_entry(sheet, df)
        path = self._path(sheet.group, sheet.name)
        if entry["status"] != EXPORTED:
            reason = "its module did not run" if df is None else "it has no rows"
            log.warning("Skipping sheet %s/%s: %s", sheet.group, sheet.name, reason)
        # Overwrite an existing sheet even when the new table is empty, so that no stale rows remain.
        if df is not None and (entry["n_rows"] or exists(self.spark, path)):
            sorted_df = df.sortWithinPartitions(df.columns[:2])
            sorted_df.write.options(**FORMATS[self.file_format]).save(
                path, self.file_format, mode="overwrite"
            )
        return entry

    def _annex(self, annex: Sheet, df: DataFrame | None) -> dict[str, object]:
        path = table_path(self.folder, annex.name)
        if df is not None:
            df = write_table(df, self.folder, annex.name)
        elif exists(self.spark, f"{path}/_SUCCESS"):
            empty_df = self.spark.createDataFrame(
                [], self.spark.read.parquet(path).schema
            ).limit(0)
            write_table(empty_df, self.folder, annex.name)
        return _manifest_entry(annex, df)

    def _path(self, group: str, name: str) -> str:
        return f"{self.folder}/{group}/{name}.{self.file_format}"


def _manifest_entry(sheet: Sheet, df: DataFrame | None) -> dict[str, object]:
    entry = {"report_group": sheet.group, "sheet": sheet.name}
    if df is None:
        return entry | {"n_rows": None, "status": MISSING, "columns": None}
    n_rows = df.count()
    return entry | {
        "n_rows": n_rows,
        "status": EXPORTED if n_rows else EMPTY,
        "columns": df.schema.toDDL(),
    }
