"""Synthetic input tables for tests. Many rows are intentionally invalid."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from creditproof.sources.schemas import SCHEMAS

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_HOT_FACILITY = 7
_FACILITIES = 150
_OBSERVATION_DATES = [
    date(2020, 1, 1) + timedelta(days=days) for days in range(-60, 1800, 31)
]


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns}),
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def build_snapshot_rows(**columns: object) -> list[dict]:
    """Build portfolio rows from list or scalar column values. Record and facility IDs are unique by default."""
    n_rows = max(len(values) for values in columns.values() if isinstance(values, list))
    id_columns = {"record_id": list(range(n_rows)), "facility_id": list(range(n_rows))}
    columns = (
        id_columns
        | {"source_system": "CORE", "loaded_at": datetime(2025, 1, 1)}
        | columns
    )
    return [
        {name: v[i] if isinstance(v, list) else v for name, v in columns.items()}
        for i in range(n_rows)
    ]


def create_portfolio_df(spark: SparkSession, **columns: object) -> DataFrame:
    return create_dataframe(spark, "raw_portfolio", build_snapshot_rows(**columns))


def write_tables(
    base_dir: Path, tables: Mapping[str, Iterable[Mapping]], n_files: int = 3
) -> str:
    """Append rows to each table's directory, split across ``n_files`` new Parquet files."""
    for name, rows in tables.items():
        table_dir = base_dir / f"{name}.parquet"
        rows = list(rows)
        table_dir.mkdir(parents=True, exist_ok=True)
        offset = len(list(table_dir.iterdir()))
        for part in range(n_files):
            pq.write_table(
                create_arrow_table(name, rows[part::n_files]),
                table_dir / f"part-{offset + part}.parquet",
            )
    return str(base_dir)


class _RandomDataGenerator(random.Random):
    def spoil(self, value: object, *replacements: object, rate: float = 0.08) -> object:
        return self.choice(replacements or [None]) if self.random() < rate else value

    def facility(self) -> int:
        return _HOT_FACILITY if self.random() < 1 / 3 else self.randrange(_FACILITIES)

    def day(self) -> date:
        return self.choice(_OBSERVATION_DATES) + timedelta(
            days=self.choice([0, 0, 1, 365, 366, self.randrange(90)])
        )

    def moment(self) -> datetime:
        return datetime(2022, 1, 1) + timedelta(
            days=150 * self.randrange(8), hours=self.randrange(2)
        )

    def with_copies(self, rows: Sequence[dict]) -> list[dict]:
        rows_with_duplicates = [
            *rows,
            *self.choices(rows, k=len(rows) // 12),
            *[rows[0]] * 15,
        ]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


@cache
def awkward_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    segments = ["RETAIL", "SME", "OVERALL", "NO_DEFAULTS", "UNUSED"]
    metrics = ["AUC", "PD_BIAS", "LGD_BIAS", "CCF_BIAS"]
    return {
        "raw_portfolio": rng.with_copies(
            [_generate_snapshot(rng, i) for i in range(2400)]
        ),
        "portfolio_extract": [_generate_extract_line(rng, i) for i in range(600)],
        "portfolio_corrections": rng.with_copies(
            [_generate_correction(rng, i) for i in range(500)]
        ),
        "pd_overrides": rng.with_copies(
            [_generate_override(rng, i) for i in range(250)]
        ),
        "default_register": rng.with_copies(
            [_generate_default_case(rng, i) for i in range(70)]
        ),
        "workout_cashflows": rng.with_copies(
            [_generate_cashflow(rng, i) for i in range(500)]
        ),
        "finding_history": rng.with_copies(
            [_generate_finding(rng) for _ in range(400)]
        ),
        "master_scale": [
            {
                "rating_grade": grade,
                "pd_lower": 0.02 * grade,
                "pd_upper": 0.05 * grade,
                "grade_pd": pd,
            }
            for grade, pd in enumerate(
                [0.0, 0.001, 0.05, 0.1, 0.2, 0.25, 0.3, 0.9, 1.0], start=1
            )
        ],
        "stress_scenarios": [
            {
                "scenario_row_id": i,
                "scenario": f"scenario {i // len(segments)}",
                "segment": segments[i % len(segments)],
                "pd_multiplier": rng.spoil(
                    rng.uniform(1, 9), *NON_FINITE_VALUES, rate=0.3
                ),
                "recovery_haircut": rng.spoil(
                    rng.random(), *NON_FINITE_VALUES, rate=0.3
                ),
                "ccf_add_on": rng.spoil(
                    rng.uniform(-0.5, 1.2), *NON_FINITE_VALUES, rate=0.3
                ),
            }
            for i in range(17)
        ],
        "threshold_profiles": [
            {
                "threshold_id": i,
                "profile_name": f"profile {i // 5}",
                "metric": metric,
                **_generate_thresholds(rng, metric),
            }
            for i, metric in enumerate([*metrics, "auc"] * 3)
        ],
        "facility_terms": [
            _generate_facility_terms(rng, i) for i in range(3, _FACILITIES + 5)
        ],
        "lgd_estimates": rng.with_copies(
            [_generate_estimate(rng, i) for i in range(900)]
        ),
    }


def _generate_snapshot(rng: _RandomDataGenerator, record_id: int) -> dict:
    obs_date = rng.choice(_OBSERVATION_DATES)
    segment = rng.spoil(
        rng.choice(["RETAIL", "RETAIL", "SME"]),
        None,
        "",
        " sme",
        "OVERALL",
        "NO_DEFAULTS",
        rate=0.2,
    )
    segment = rng.spoil(segment, "NO_PDS", f"RARE {record_id % 9}", rate=0.02)
    pd = round(
        rng.betavariate(1.2, 9) * (1 + (obs_date.year > 2022) / 2), rng.choice([2, 9])
    )
    defaulted = segment != "NO_DEFAULTS" and rng.random() < 0.1 + pd
    pd = rng.spoil(
        rng.spoil(pd, 0.045, rate=0.3),
        *NON_FINITE_VALUES,
        0.0,
        -0.0,
        -0.01,
        0.0003,
        0.0002,
        1.0,
        2.5,
    )
    limit = 100.0 * rng.randrange(1, 400)
    drawn = rng.spoil(round(limit * rng.uniform(-0.05, 1.1), 2), limit, limit * 0.3)
    outcome = {
        "predicted_lgd": rng.spoil(round(rng.uniform(0.2, 0.7), 2), *NON_FINITE_VALUES),
        "realized_lgd": rng.spoil(
            rng.uniform(-0.1, 1.3), 0.0, 0.0, -0.0, *NON_FINITE_VALUES, rate=0.35
        ),
        "recovery_months": rng.choice([None, 0, 12, 13, 24, 25, 36, 37]),
        "ead_at_default": rng.spoil(
            round(limit * rng.uniform(0.4, 1.2), 2), *NON_FINITE_VALUES
        ),
    }
    return {
        "record_id": record_id,
        "facility_id": rng.facility(),
        "customer_id": rng.spoil(rng.facility()),
        "obs_date": rng.spoil(obs_date, rate=0.03),
        "cohort_quarter": rng.spoil(f"{obs_date.year}Q1", None, ""),
        "segment": segment,
        "industry": rng.spoil(rng.choice(["TRADE", "ENERGY"]), None, "  ", "trade "),
        "region": rng.spoil(rng.choice(["NORTH", "SOUTH"]), None, "nysköve", "\tNORTH"),
        "rating_grade": rng.spoil(rng.randint(1, 10), None, 0, 99),
        "pd_score": rng.spoil(rng.randint(400, 800)),
        "predicted_pd": None if segment == "NO_PDS" else pd,
        "default_12m": rng.spoil(int(defaulted), None, 2, -1, rate=0.04),
        "credit_limit": rng.spoil(limit, 0.0, 1e7, *NON_FINITE_VALUES),
        "current_drawn": rng.spoil(drawn, *NON_FINITE_VALUES, rate=0.02),
        "predicted_ccf": rng.spoil(rng.random(), -0.2, 1.7, *NON_FINITE_VALUES),
        "override_flag": rng.spoil(int(rng.random() < 0.25), None, 2),
        "pd_post_override": rng.spoil(
            rng.choice([0.045, 0.1, rng.random() / 2]), *NON_FINITE_VALUES, rate=0.3
        ),
        "source_system": rng.choice(["CORE", "CARDS", "core"]),
        "loaded_at": rng.moment(),
        **(outcome if defaulted or rng.random() < 0.02 else {}),
    }


def _generate_extract_line(rng: _RandomDataGenerator, line_id: int) -> dict:
    ints = ["17", "007", "-1", "+4", "1.0", "٣", "2147483648", "9223372036854775808"]
    rates = [
        "3.25%",
        "-0.5%",
        "100%",
        "3.25",
        "3,25%",
        ".5%",
        "5.%",
        "1e2%",
        "3 %",
        "NaN%",
    ]
    amounts = ["1,250,000", "-12.50", "1,2,3", "****", ",", "1e3", "12\n", "Infinity"]
    dates = [
        "05MAR2022",
        "29feb2024",
        "29FEB2023",
        "31APR2022",
        "5MAR2022",
        "05XYZ2022",
        "01JAN0000",
        "2022-03-05",
    ]
    texts = ["SME", "Nysköve", " two words "]
    fields = [
        ints,
        dates,
        texts,
        texts,
        texts,
        texts,
        ints,
        rates,
        ints,
        rates,
        rates,
        ints,
        amounts,
        amounts,
        rates,
    ]
    line = "|".join(
        rng.spoil(values[0], *values, "", ".", " . ", f"  {values[0]} ", rate=0.1)
        for values in fields
    )
    return {
        "line_id": line_id,
        "file_name": f"book_{line_id // 200}.txt",
        "line_no": line_id % 200 + 1,
        "line_text": rng.spoil(
            line, None, "", "   ", "\t", line[:20], f"{line}|remark", "|" * 14
        ),
        "received_at": rng.moment(),
    }


def _generate_correction(rng: _RandomDataGenerator, correction_id: int) -> dict:
    return {
        "correction_id": correction_id,
        "facility_id": rng.facility(),
        "obs_date": rng.spoil(rng.choice(_OBSERVATION_DATES), None, date(2031, 5, 5)),
        "change_type": rng.spoil(rng.choice("UUD"), None, "u", "X"),
        "segment": rng.spoil("RESTATED"),
        "predicted_pd": rng.spoil(rng.random(), *NON_FINITE_VALUES),
        "default_12m": rng.spoil(rng.randint(0, 1)),
        "realized_lgd": rng.spoil(rng.random(), *NON_FINITE_VALUES),
        "issued_at": rng.moment(),
        "received_at": rng.moment(),
    }


def _generate_override(rng: _RandomDataGenerator, override_id: int) -> dict:
    return {
        "override_id": override_id,
        "facility_id": rng.facility(),
        "valid_from": rng.spoil(rng.day()),
        "valid_until": rng.spoil(rng.day(), rate=0.3),
        "pd_post_override": rng.spoil(
            rng.choice([0.045, 0.1000005, 0.10001]), *NON_FINITE_VALUES
        ),
        "decision": rng.spoil(
            "APPROVED", None, " approved ", "REJECTED", "PENDING", rate=0.4
        ),
        "reason_code": ["MANAGEMENT", " management", "LITIGATION", "", None][
            override_id % 5
        ],
        "entered_at": rng.moment(),
    }


def _generate_default_case(rng: _RandomDataGenerator, default_id: int) -> dict:
    return {
        "default_id": default_id,
        "facility_id": rng.spoil(rng.randrange(_FACILITIES + 20), _HOT_FACILITY),
        "default_date": date(2015, 1, 1) if default_id == 69 else rng.spoil(rng.day()),
        "ead_at_default": rng.spoil(
            rng.uniform(1e3, 1e5), 0.0, -5.0, *NON_FINITE_VALUES, rate=0.15
        ),
        "closed_date": rng.spoil(rng.day(), rate=0.4),
        "outcome": ["CURED", "SETTLED", "WRITTEN_OFF", " cured", "SOLD", None][
            default_id % 6
        ],
        "reported_at": rng.moment(),
    }


def _generate_cashflow(rng: _RandomDataGenerator, cashflow_id: int) -> dict:
    return {
        "cashflow_id": cashflow_id,
        "default_id": rng.spoil(rng.spoil(rng.randrange(60), 3, rate=1 / 3), None, 999),
        "value_date": rng.spoil(rng.day()),
        "flow_type": rng.spoil(
            rng.choice(["PAYMENT", "COLLATERAL", "COST"]), None, "WRITE_OFF", "payment"
        ),
        "amount": rng.spoil(round(rng.uniform(-200, 5000), 2), *NON_FINITE_VALUES),
        "booked_at": rng.moment(),
    }


def _generate_finding(rng: _RandomDataGenerator) -> dict:
    run_dates = [
        date(2025, 3, 31),
        date(2025, 8, 31),
        date(2025, 9, 2),
        date(2025, 12, 31),
        date(2026, 3, 31),
    ]
    finding_date = rng.spoil(
        rng.choice(run_dates),
        date(2026, 6, 30),
        date(2026, 7, 1),
        date(2024, 11, 30),
        rate=0.2,
    )
    return {
        "finding_id": f"F{rng.randrange(30)}",
        "model_name": rng.spoil(f"MODEL {rng.randrange(12)}", "model 1", rate=1 / 3),
        "module_name": rng.choice(["PD", "LGD"]),
        "test_name": "Accuracy",
        "segment": rng.choice([None, "OVERALL"]),
        "severity": rng.spoil(rng.randint(1, 5), None, 0),
        "metric_value": rng.spoil(1.5, *NON_FINITE_VALUES),
        "rag_status": rng.spoil(
            rng.choice(["RED", "AMBER", "GREEN"]), None, "", " red", "blue", rate=0.3
        ),
        "finding_text": rng.spoil("Made-up finding"),
        "finding_date": finding_date,
        "closed_date": rng.spoil(
            finding_date + timedelta(days=rng.choice([0, 1, 91, 92, 200])), rate=0.5
        ),
    }


def _generate_facility_terms(rng: _RandomDataGenerator, facility_id: int) -> dict:
    asset_class = ["MORTGAGE", "REVOLVING", "OTHER_RETAIL", "CORPORATE"][
        facility_id % 4
    ]
    return {
        "facility_id": facility_id,
        "asset_class": rng.spoil(
            asset_class, None, "", " corporate ", "UNCLASSIFIED", rate=0.15
        ),
        "maturity_date": rng.spoil(
            rng.day() + timedelta(days=rng.choice([0, 1500])), rate=0.2
        ),
        "model_name": rng.spoil(
            f"MODEL {facility_id % 3}", None, "model 1", f"SMALL {facility_id}"
        ),
    }


def _generate_estimate(rng: _RandomDataGenerator, estimate_id: int) -> dict:
    return {
        "estimate_id": estimate_id,
        "facility_id": rng.facility(),
        "estimate_date": rng.spoil(rng.day()),
        "predicted_lgd": rng.spoil(
            rng.random(), 0.0, 1.0, -1.0, 45.0, *NON_FINITE_VALUES, rate=0.15
        ),
        "received_at": rng.moment(),
    }


def _generate_thresholds(rng: _RandomDataGenerator, metric: str) -> dict:
    green_limit = rng.uniform(0.55, 0.7) if metric == "AUC" else rng.uniform(0, 0.1)
    return {
        "green_limit": green_limit,
        "amber_limit": green_limit - 0.07 if metric == "AUC" else 2 * green_limit,
    }
