"""Streaming jobs receive input files in random order and restart from their checkpoints between files."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricetrail.expected import build_expected_sql
from pricetrail.sources.inputs import stream_input
from pricetrail.sources.table import Table
from pricetrail.stores.bronze import BronzeStore
from pricetrail.streaming import jobs, monitors, queries
from tests.builders import append_input_files, at, detail, make_landing_lines
from tests.comparison import assert_matches_sql, rows
from tests.random_market import random_responses

SOURCES = {
    "stream_bronze_ingest": "landing_lines",
    "stream_listing_prices": "api_responses",
    "stream_scd_listing_prices": "api_responses",
    "stream_record_lows": "api_responses",
    "stream_request_windows": "api_responses",
    "stream_run_state": "run_events",
}


def test_micro_batch_compaction_preserves_counts(spark, tmp_path):
    records = random_responses(seed=2, days=5)
    for offset in range(4):
        input_dir = append_input_files(tmp_path, api_responses=records[offset::4])
    update_log = monitors.UpdateLog(
        spark, tmp_path / "windows", monitors.WINDOW_KEYS, compact_after=3
    )
    stream_df = stream_input(spark, input_dir, "api_responses", batch_bytes=1)
    jobs.run_available_now(
        update_log.writer(monitors.aggregate_hourly_requests(stream_df)),
        str(tmp_path / "checkpoint"),
    )
    assert len(update_log.table.version().folders) == 2
    assert_matches_sql(
        update_log.read(), input_dir, build_expected_sql("stream_request_windows")
    )


def test_ingest_leaves_no_staged_or_cached_payloads(spark, tmp_path):
    marker = "payload-made-up-for-this-test"
    for file_index in range(10):
        input_dir = append_input_files(
            tmp_path,
            landing_lines=make_landing_lines(
                f"file {file_index}", detail("P", 1, marker)
            ),
        )
    bronze = BronzeStore(spark, tmp_path / "bronze")
    jobs.run_available_now(
        jobs.ingest(stream_input(spark, input_dir, "landing_lines", 1), bronze),
        str(tmp_path / "checkpoint"),
    )
    assert rows(bronze.responses(), "id") == [
        (response_id,) for response_id in range(1, 11)
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert not any(
        marker.encode() in file.read_bytes()
        for file in checkpoint_dir.glob("stage-*/*.parquet")
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_run_is_stuck_until_finish_event_arrives(spark, tmp_path):
    def process_event(
        run_id: str, kind: str, hour: float, status: str = "running"
    ) -> list[tuple]:
        event = {
            "event_id": int(hour * 10),
            "run_id": run_id,
            "kind": kind,
            "event_at": at(1, hour),
            "status": status,
        }
        input_dir = append_input_files(tmp_path, run_events=[event])
        return rows(
            queries.stream_run_state(spark, input_dir, str(tmp_path / "job")),
            "run_id",
            "state",
        )

    assert process_event("a", "start", 1) == [("a", "running")]
    assert process_event("b", "heartbeat", 2.5) == [("a", "stuck")]
    assert process_event("a", "finish", 1.5, "success") == [("a", "success")]
    assert "RocksDB" in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
