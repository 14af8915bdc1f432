"""Streaming queries produce the same final table regardless of input batching or failures."""

from collections.abc import Iterator
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from creditproof.queries import catalog, monitoring
from creditproof.sources.tables import stream_table
from creditproof.streaming import matching, monitors, runtime, trackers, upsert
from creditproof.streaming.ledger import BatchStore
from tests.compare import assert_matches_sql
from tests.tables import awkward_tables, build_snapshot_rows, write_tables

STREAMING_QUERIES = [name for name in catalog() if name.startswith("stream_")]


def generate_micro_batches(
    query_name: str, n_batches: int
) -> Iterator[dict[str, list[dict]]]:
    """Yield the edge-case tables in micro-batches. Rows are shuffled, so duplicates and versions arrive far apart."""
    tables = awkward_tables()
    base_year_rows = [
        row
        for row in tables["raw_portfolio"]
        if row["obs_date"] and row["obs_date"].year == 2021
    ]
    base_ids = {row["record_id"] for row in base_year_rows}
    streamed_tables = {
        table: tables[table]
        for table in ("raw_portfolio", "default_register", "workout_cashflows")
    }
    initial_load = {}
    if query_name == "stream_psi_monitor":
        initial_load["raw_portfolio"] = base_year_rows
        streamed_tables["raw_portfolio"] = [
            row for row in tables["raw_portfolio"] if row["record_id"] not in base_ids
        ]
    if query_name == "stream_workout_tracker":
        initial_load["default_register"], streamed_tables["default_register"] = (
            tables["default_register"],
            [],
        )
    for batch_index in range(n_batches):
        yield {
            table: rows[batch_index::n_batches] + initial_load.pop(table, [])
            for table, rows in streamed_tables.items()
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_resumes_after_each_batch(spark, tmp_path, name):
    for batch in [*generate_micro_batches(name, 3), {}]:
        data_dir = write_tables(tmp_path / "in", batch, n_files=1)
        result_df = catalog()[name](spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result_df, name, data_dir)


@pytest.mark.parametrize(
    "name", ["stream_calibration_monitor", "stream_facility_state"]
)
@pytest.mark.parametrize("failing_delivery", [0, 1])
def test_stream_recovers_from_partial_write(
    spark, tmp_path, monkeypatch, name, failing_delivery
):
    original_write_parts = upsert._write_parts

    def write_partially_then_fail(df, *args):
        original_write_parts(df.filter("hash(*) % 2 = 0"), *args)
        raise OSError("stopped by the test")

    for batch_index, batch in enumerate(generate_micro_batches(name, 2)):
        data_dir = write_tables(tmp_path / "in", batch, n_files=1)
        if batch_index == failing_delivery:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                patch.setattr(upsert, "_write_parts", write_partially_then_fail)
                catalog()[name](spark, data_dir, f"{tmp_path}/out")
        result_df = catalog()[name](spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result_df, name, data_dir)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, name
):
    def start_failing_stream(stream_df, process_batch, *args):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped by the test")

        return runtime.follow(stream_df, process_batch_then_fail, *args)

    first_batch, second_batch = generate_micro_batches(name, 2)
    query = catalog()[name]
    out_dir = f"{tmp_path}/out"
    query(spark, write_tables(tmp_path / "in", first_batch, n_files=1), out_dir)
    data_dir = write_tables(tmp_path / "in", second_batch, n_files=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(upsert, "follow", start_failing_stream)
        patch.setattr(matching, "follow", start_failing_stream)
        query(spark, data_dir, out_dir)
    assert_matches_sql(query(spark, data_dir, out_dir), name, data_dir)


def test_batch_store_deduplicates_keys_and_returns_same_rows_on_replay(spark, tmp_path):
    store = BatchStore(str(tmp_path), "id bigint, day date", "day")

    def deduplicate_batch(batch_id, ids):
        batch_df = spark.createDataFrame(
            [(i, date(1970, 1, i)) for i in ids], store.schema
        )
        return sorted(
            row.id for row in store.admit(batch_df, batch_id, ["id"]).collect()
        )

    assert deduplicate_batch(0, [1, 2, 2]) == [1, 2]
    assert deduplicate_batch(1, []) == []
    assert deduplicate_batch(2, [2, 3, 3]) == deduplicate_batch(2, [2, 3, 3]) == [3]
    assert store.before(spark, 3, days=[0]).count() == 3


def test_batch_store_compacts_batches_and_prunes_partitions(spark, tmp_path):
    store = BatchStore(str(tmp_path), "id bigint, day date", "day", fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 4, 5, 6, 7, 7, 8, 9, 10):
        batch_df = spark.range(batch_id, batch_id + 1).selectExpr(
            "id", "date_from_unix_date(int(id % 2 * 1000)) AS day"
        )
        store.record(batch_df, batch_id)
    assert len(list(tmp_path.iterdir())) == 7
    for file in tmp_path.glob("*/period=0/*.parquet"):
        file.write_text("corrupted on purpose, so that reading this period would fail")
    assert sorted(row.id for row in store.before(spark, 11, days=[1000]).collect()) == [
        1,
        3,
        5,
        7,
        9,
    ]


@pytest.mark.parametrize(
    ("name", "source", "table"),
    [
        ("stream_facility_state", "raw_portfolio", "facility_ratings"),
        ("stream_workout_tracker", "workout_cashflows", "workout_cases"),
    ],
)
def test_small_batch_after_backlog_writes_only_changed_keys(
    spark, tmp_path, name, source, table
):
    data_dir = write_tables(tmp_path / "in", awkward_tables(), n_files=1)
    out_dir = tmp_path / "out"
    catalog()[name](spark, data_dir, str(out_dir))
    original_files = set((out_dir / f"{table}.parquet").rglob("*"))
    overrides = {
        "record_id": -1,
        "obs_date": date(2030, 1, 1),
        "cashflow_id": -1,
        "default_id": 3,
        "flow_type": "COST",
    }
    write_tables(
        tmp_path / "in",
        {source: [awkward_tables()[source][0] | overrides | {"amount": 5.0}] * 2},
        n_files=1,
    )
    assert_matches_sql(catalog()[name](spark, data_dir, str(out_dir)), name, data_dir)
    assert set((out_dir / f"{table}.parquet").rglob("*")) == original_files
    assert spark.read.parquet(f"{out_dir}/{table}_changes.parquet").count() == 1


def test_pending_changes_are_merged_once_even_if_compaction_fails(
    spark, tmp_path, monkeypatch
):
    name = "stream_workout_tracker"
    original_write_parts = upsert._write_parts

    def fail_before_clearing_changes(df, path, mode):
        if path.endswith("_changes.parquet"):
            raise OSError("stopped by the test")
        original_write_parts(df, path, mode)

    monkeypatch.setattr(
        trackers, "BufferedTable", partial(upsert.BufferedTable, fold_every=2)
    )
    for batch_index, batch in enumerate(generate_micro_batches(name, 4)):
        data_dir = write_tables(tmp_path / "in", batch, n_files=1)
        if batch_index == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                patch.setattr(upsert, "_write_parts", fail_before_clearing_changes)
                catalog()[name](spark, data_dir, f"{tmp_path}/out")
        assert_matches_sql(
            catalog()[name](spark, data_dir, f"{tmp_path}/out"), name, data_dir
        )
    assert [
        path.name for path in tmp_path.glob("out/workout_cases_changes.parquet/batch=*")
    ] == ["batch=3"]


def test_matching_late_default_skips_intervening_partitions(spark, tmp_path):
    records = build_snapshot_rows(
        facility_id=1, obs_date=[date(2010, 1, 1), date(2015, 1, 1), date(2020, 1, 1)]
    )
    data_dir = write_tables(
        tmp_path / "in", {"raw_portfolio": records, "default_register": []}, n_files=1
    )
    monitoring.stream_default_matching(spark, data_dir, f"{tmp_path}/out")
    _, middle_period_file, _ = sorted(
        tmp_path.glob("out/*.checkpoint/estimates/*/*/*.parquet")
    )
    middle_period_file.write_text(
        "corrupted on purpose, so that reading this period would fail"
    )
    cases = [
        {"default_id": year, "facility_id": 1, "default_date": date(year, 1, 31)}
        for year in (2010, 2020)
    ]
    write_tables(tmp_path / "in", {"default_register": cases}, n_files=1)
    matches_df = monitoring.stream_default_matching(spark, data_dir, f"{tmp_path}/out")
    assert [row.days_to_default for row in matches_df.collect()] == [30, 30]


def test_backlog_is_processed_in_multiple_batches(spark, awkward_dir, tmp_path):
    query = monitors.monitor_quality(
        stream_table(spark, awkward_dir, "raw_portfolio", 1), str(tmp_path)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(
        monitors.DAILY_QUALITY.read(spark, str(tmp_path)),
        "stream_dq_monitor",
        awkward_dir,
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    first_batch, second_batch = generate_micro_batches("stream_dq_monitor", 2)
    data_dir = write_tables(tmp_path / "in", first_batch, n_files=1)
    out_dir = f"{tmp_path}/out"
    write_tables(tmp_path / "next", second_batch, n_files=1)
    query = monitors.monitor_quality(
        stream_table(spark, data_dir, "raw_portfolio"), out_dir, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        staged_file = tmp_path / "next/raw_portfolio.parquet/part-0.parquet"
        (tmp_path / "in/raw_portfolio.parquet/part-1.parquet").hardlink_to(staged_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        monitors.DAILY_QUALITY.read(spark, out_dir), "stream_dq_monitor", data_dir
    )


def test_matching_handles_min_and_max_sentinel_dates(spark, tmp_path):
    regular_row, *sentinel_rows = build_snapshot_rows(
        facility_id=1, obs_date=[date(2022, 1, 1), date.max, date.min]
    )
    default_dates = [date(2022, 2, 1), date.min]
    cases = [
        {"default_id": i, "facility_id": 1, "default_date": day}
        for i, day in enumerate(default_dates)
    ]
    for records, defaults in (([regular_row], []), (sentinel_rows, cases)):
        data_dir = write_tables(
            tmp_path / "in",
            {"raw_portfolio": records, "default_register": defaults},
            n_files=1,
        )
        matches_df = monitoring.stream_default_matching(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert [row.days_to_default for row in matches_df.collect()] == [31]


def test_late_record_rewrites_only_affected_partition(spark, tmp_path):
    first_row, second_row, late_row = build_snapshot_rows(
        obs_date=[date(2021, 3, 1), date(2024, 3, 1), date(2021, 3, 9)], default_12m=1
    )
    file_listings = []
    for batch in ([first_row, second_row], [late_row, first_row]):
        data_dir = write_tables(tmp_path / "in", {"raw_portfolio": batch}, n_files=1)
        result_df = monitoring.stream_calibration_monitor(
            spark, data_dir, f"{tmp_path}/out"
        )
        file_listings.append(
            set((tmp_path / "out/monthly_calibration.parquet/part=2024").iterdir())
        )
    assert {row.obs_month.year: row.n_obs for row in result_df.collect()} == {
        2021: 2,
        2024: 1,
    }
    assert file_listings[0] == file_listings[1]


def test_psi_baseline_ignores_late_arriving_base_year_rows(spark, tmp_path):
    pds = [i / 200 for i in range(100)]
    first_batch = build_snapshot_rows(obs_date=date(2021, 6, 1), predicted_pd=pds)
    second_batch = build_snapshot_rows(
        obs_date=[date(2021, 7, 1)] * 100 + [date(2022, 1, 1)] * 100,
        predicted_pd=[0.9] * 100 + pds,
    )
    for batch in (first_batch, second_batch):
        data_dir = write_tables(tmp_path / "in", {"raw_portfolio": batch}, n_files=1)
        result_df = monitoring.stream_psi_monitor(spark, data_dir, f"{tmp_path}/out")
    assert result_df.collect() == [(date(2022, 1, 1), 100, 0.0, "GREEN")]
