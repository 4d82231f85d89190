"""Tests for streaming jobs across micro-batches and restarts. All messages are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import batched
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_as_map,
    make_patient,
    read_table_rows,
    parse_utc,
    write_parquet,
)
from wardlake.ml.forests import COST_FOREST, Forest
from wardlake.ml.queries import saved_model
from wardlake.ml.scoring import score_cost
from wardlake.operators.outliers import Baseline
from wardlake.operators.records import latest_per_key
from wardlake.plans import queries as layer_queries
from wardlake.plans.bronze import ingest
from wardlake.plans.silver import compact_silver, read_silver, refresh_silver
from wardlake.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from wardlake.sources.datasets import load, table_path
from wardlake.sources.frames import create_dataframe
from wardlake.sources.lake import Lake
from wardlake.sources.tables import read_table, replace_table
from wardlake.streaming import feeds, monitors, queries, silver
from wardlake.streaming.messages import decode_messages
from wardlake.streaming.sinks import StreamRun, read_latest_updates
from wardlake.streaming.sources import as_messages, stream_table
from wardlake.streaming.windows import compute_sliding_window_stats


class StreamHarness:
    """Feeds a streaming job one file at a time, restarting it from its checkpoint for each."""

    def __init__(self, spark, folder, start, schema=MESSAGE_SCHEMA):
        self.spark = spark
        self.start = start
        self.schema = schema
        self.input = folder / "input"
        self.output = str(folder / "output")
        self.run = StreamRun(
            str(folder / "progress"), catch_up=True, state_partitions=2
        )
        self.input.mkdir()

    def send(self, rows):
        write_parquet(
            self.input / f"{len(list(self.input.iterdir()))}.parquet", rows, self.schema
        )
        return self.resume()

    def resume(self):
        stream_df = stream_table(
            self.spark, str(self.input), self.schema, files_per_batch=1
        )
        query = self.start(stream_df, self.output, self.run)
        query.awaitTermination()
        return query

    def send_twice(self, rows):
        """Send and replay a batch, simulating a crash between sink write and checkpoint commit."""
        commits_dir = Path(self.run.checkpoint_path, "commits")
        existing_commits = set(commits_dir.glob("*"))
        self.send(rows)
        for commit in set(commits_dir.glob("*")) - existing_commits:
            commit.unlink()
        assert self.resume().recentProgress, "no batch was replayed"

    def send_in_halves(self, rows):
        first_batch, second_batch = batched(rows, (len(rows) + 1) // 2)
        self.send(first_batch)
        self.send_twice(second_batch)
        return self.output


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


@pytest.fixture
def messages(awkward_dir, configure):
    # Disable no-data micro-batches so the last commit always belongs to the batch with data.
    configure("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    return sorted(
        read_table_rows(awkward_dir, "patient_messages"),
        key=lambda row: row["arrived_at"],
    )


@pytest.fixture(scope="module")
def baseline(spark, awkward_dir):
    return Baseline.of(load(spark, awkward_dir, "silver_patients"), "cost")


def bind_second_arg(start, value):
    return lambda stream_df, *args: start(stream_df, value, *args)


def make_message(arrival_time, **payload):
    arrived_at = parse_utc(f"2025-03-29T{arrival_time}")
    return {"message_id": 0, "arrived_at": arrived_at, "payload": json.dumps(payload)}


def test_ingestion_is_exactly_once_and_merges_with_batch_loads(
    spark, feed, messages, awkward_dir, tmp_path
):
    streamed_path = feed(feeds.start_ingestion).send_in_halves(messages)
    decoded_df = read_table(spark, streamed_path).drop(
        "source_system", "ingestion_date"
    )
    assert_matches_sql(decoded_df, awkward_dir, queries.STREAM_INGEST_BRONZE_SQL)
    silver_path = str(tmp_path / "silver")
    bronze_path = table_path(awkward_dir, "bronze_records")
    refresh_silver(spark, bronze_path, silver_path, streamed_path=streamed_path)
    silver_df = read_silver(spark, silver_path)
    assert_matches_sql(
        silver_df, awkward_dir, layer_queries.BATCH_AND_STREAM_SILVER_SQL
    )


def test_masked_feed_resumes_from_checkpoint(spark, feed, messages, awkward_dir):
    output_path = feed(feeds.start_masked_feed).send_in_halves(messages)
    assert_matches_sql(
        read_table(spark, output_path), awkward_dir, queries.STREAM_MASKED_FEED_SQL
    )


def test_cost_alerts_are_written_exactly_once(
    spark, feed, messages, awkward_dir, baseline
):
    output_path = feed(
        bind_second_arg(feeds.start_cost_alerts, baseline)
    ).send_in_halves(messages)
    assert read_table(spark, output_path).count() > 0
    assert_matches_sql(
        read_table(spark, output_path), awkward_dir, queries.STREAM_COST_ALERTS_SQL
    )


def test_streamed_predictions_equal_batch_predictions(
    spark, feed, messages, awkward_dir
):
    model_path = saved_model(load(spark, awkward_dir, "silver_patients"), COST_FOREST)
    output_path = feed(
        bind_second_arg(feeds.start_cost_scoring, model_path)
    ).send_in_halves(messages)
    decoded_df = decode_messages(load(spark, awkward_dir, "patient_messages"))
    scored_df = score_cost(
        Forest.load(spark, model_path), decoded_df.dropna(subset=COST_FOREST.features)
    )
    expected = collect_dicts(scored_df.select("message_id", "cost", "predicted_cost"))
    assert_same_rows(collect_dicts(read_table(spark, output_path)), expected)
    assert_same_rows(
        collect_dicts(queries.stream_cost_scoring(spark, awkward_dir)), expected
    )


def test_live_summary_counts_late_messages_once(spark, feed, messages, awkward_dir):
    output_path = feed(monitors.start_live_summary).send_in_halves(messages[::-1])
    assert_matches_sql(
        read_table(spark, output_path), awkward_dir, queries.STREAM_GOLD_SUMMARY_SQL
    )


def test_hourly_quality_counts_span_batches(spark, feed, messages, awkward_dir):
    output_path = feed(monitors.start_quality_monitor).send_in_halves(messages)
    hourly_df = read_latest_updates(spark, output_path, ["hour_start"])
    assert_matches_sql(hourly_df, awkward_dir, queries.STREAM_QUALITY_MONITOR_SQL)


def test_cost_windows_emit_only_updates_and_evict_expired_state(spark, feed):
    job = feed(monitors.start_cost_windows, SILVER_SCHEMA)
    job.send(
        [make_patient("A", "2025-01-01T11:00"), make_patient("B", "2025-01-01T12:30")]
    )
    slightly_late = make_patient("C", "2025-01-01T12:29")
    too_late = make_patient("D", "2025-01-01T11:00")
    query = job.send([slightly_late, too_late])
    emitted_df = read_table(spark, job.output).where("batch_id > 0")
    counts = collect_as_map(emitted_df, "window_start", "record_count")
    assert counts == {
        parse_utc(f"2025-01-01T12:{m}"): 1 if m == 25 else 2 for m in range(25, 30)
    }
    assert query.lastProgress.stateOperators[0].numRowsTotal == 6
    assert read_latest_updates(spark, job.output, ["window_start"]).count() == 11


@pytest.mark.parametrize("sent", ["2025-03-29T14:30:00Z", "1969-12-31T12:00:00Z"])
def test_on_time_message_counts_in_five_windows_regardless_of_event_date(
    spark, feed, sent
):
    job = feed(monitors.start_sender_windows)
    job.send([make_message("13:00", timestamp=sent)])
    windows_df = read_latest_updates(spark, job.output, ["window_start"])
    counts = collect_as_map(windows_df, "window_end", "record_count")
    assert counts == {
        parse_utc(sent) + timedelta(minutes=offset): 1 for offset in range(1, 6)
    }


def test_max_lead_hours_prevents_clock_skew_from_advancing_watermark(spark, feed):
    def make_event(event_time, cost):
        return make_message("13:00", timestamp=f"2025-03-29T{event_time}Z", cost=cost)

    job = feed(partial(monitors.start_sender_windows, max_lead_hours=1))
    job.send(
        [
            make_event("12:30:00", 1.0),
            make_event("25:00:00", 9.0),
            make_event("23:00:00", 8.0),
        ]
    )
    job.send([make_event("12:20:00", 2.0), make_event("12:14:59", 3.0)])
    windows_df = read_latest_updates(spark, job.output, ["window_start"])
    assert collect_as_map(
        windows_df.groupBy("avg_cost").count(), "avg_cost", "count"
    ) == {1.0: 5, 2.0: 5}


def test_sender_windows_drop_only_late_messages(spark, feed, shared_dir):
    message_rows = read_table_rows(shared_dir, "patient_messages")
    message_rows.sort(key=lambda row: (row["arrived_at"], row["message_id"]))
    on_time_counts = Counter()
    total_counts = Counter()
    max_event_time = parse_utc("2000-01-01")
    for row in message_rows:
        try:
            event_time = datetime.strptime(
                json.loads(row["payload"])["timestamp"], "%Y-%m-%dT%H:%M:%S%z"
            )
        except (KeyError, TypeError, ValueError):
            continue
        window_starts = [
            event_time.replace(second=0) - timedelta(minutes=offset)
            for offset in range(5)
        ]
        total_counts.update(window_starts)
        on_time_counts.update(
            window_starts
            if event_time >= max_event_time - timedelta(minutes=10)
            else []
        )
        max_event_time = max(max_event_time, event_time)

    job = feed(monitors.start_sender_windows)
    for batch in batched(message_rows, len(message_rows) // 3 + 1):
        job.send(batch)
    windows_df = read_latest_updates(spark, job.output, ["window_start"])
    actual_counts = Counter(collect_as_map(windows_df, "window_start", "record_count"))
    assert on_time_counts <= actual_counts < total_counts


def test_spike_is_flagged_immediately_and_cleared_when_average_drops(spark, feed):
    job = feed(
        bind_second_arg(monitors.start_spike_detection, Baseline(1000, 100.0, 10.0))
    )
    for cost, is_spike in ((140, True), (100, False)):
        job.send([make_message("12:00", cost=cost), make_message("12:00", cost="900")])
        windows = read_latest_updates(spark, job.output, ["window_start"]).collect()
        assert [window.is_spike for window in windows] == [is_spike] * 5


def test_silver_upsert_is_order_independent_and_idempotent(spark, feed, awkward_dir):
    job = feed(silver.start_silver_upsert, BRONZE_SCHEMA)
    job.output = layer_queries.lake_with_silver(spark, awkward_dir).silver
    job.send_in_halves(read_table_rows(awkward_dir, "bronze_records")[::-1])
    merged_df = read_silver(spark, job.output)
    assert_matches_sql(merged_df, awkward_dir, queries.STREAM_SILVER_UPSERT_SQL)


def test_silver_upsert_supports_initially_empty_bronze(spark, tmp_path):
    lake = Lake.under(str(tmp_path / "lake"))
    csv_path = tmp_path / "a.csv"
    Path(lake.bronze).mkdir(parents=True)
    csv_path.write_text("patient_id,cost\nA,9\nA,1\n")
    stream_df = stream_table(spark, lake.bronze, BRONZE_SCHEMA)
    ingest(spark, str(csv_path), "ehr", lake.bronze, parse_utc("2025-04-01"))
    config = StreamRun(str(tmp_path / "progress"), catch_up=True)
    silver.start_silver_upsert(stream_df, lake.silver, config).awaitTermination()
    merged_df = read_silver(spark, lake.silver)
    assert collect_as_map(merged_df, "ingestion_date", "cost") == {
        parse_utc("2025-04-01").date(): 1.0
    }


def test_cost_windows_write_to_console_and_preserve_session_shuffle_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "200")
    path = write_parquet(
        tmp_path / "records.parquet",
        [make_patient("A"), make_patient("B")],
        SILVER_SCHEMA,
    )
    config = StreamRun(str(tmp_path / "progress"), state_partitions=3)
    query = monitors.start_cost_windows(
        stream_table(spark, path, SILVER_SCHEMA), None, config
    )
    try:
        query.processAllAvailable()
        assert query.isActive and query.recentProgress[0].sink.numOutputRows == 5
        assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 3
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        query.stop()


def test_silver_windows_reflect_upserts_and_recover_after_restart(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    updates_path = str(tmp_path / "updates")
    config = StreamRun(str(tmp_path / "progress"))
    totals = []
    patients = [
        make_patient("A", source_system=""),
        make_patient("B", "2025-01-01T09:00"),
    ]
    replace_table(
        create_dataframe(spark, patients, SILVER_SCHEMA), silver_path, "source_system"
    )
    with pytest.raises(ValueError, match="follow its versions"):
        stream_table(spark, silver_path, SILVER_SCHEMA)

    ten_minutes_late = make_patient("C", "2025-01-01T08:50")
    too_late = make_patient("D", "2025-01-01T08:40")
    for late_record in (ten_minutes_late, too_late):
        query = silver.start_silver_windows(spark, silver_path, updates_path, config)
        try:
            for records in ([], [late_record]):
                if records:
                    silver.upsert_latest_records(
                        create_dataframe(spark, records, BRONZE_SCHEMA), silver_path
                    )
                query.processAllAvailable()
                windows_df = silver.read_current_windows(spark, updates_path)
                totals.append(windows_df.agg(F.sum("record_count")).first()[0])
        finally:
            query.stop()
    assert totals == [10, 15, 15, 15]
    assert read_table(spark, str(tmp_path / "progress" / "minutes")).count() == 2


def test_streaming_upsert_expires_only_its_own_old_versions(spark, feed):
    job = feed(partial(silver.start_silver_upsert, keep_versions=2), BRONZE_SCHEMA)
    initial_version = replace_table(
        create_dataframe(spark, [make_patient("Z")], SILVER_SCHEMA),
        job.output,
        "source_system",
    )
    for patient_id in "ABCD":
        write_parquet(
            job.input / f"{patient_id}.parquet",
            [make_patient(patient_id)],
            BRONZE_SCHEMA,
        )
    job.resume()
    assert sorted(
        row.patient_id for row in read_silver(spark, job.output).collect()
    ) == [*"ABCDZ"]
    assert (
        Path(initial_version.path).is_dir()
        and len(list(Path(initial_version.path).parent.iterdir())) == 3
    )


def test_silver_window_updates_emit_old_and_new_windows_of_changed_records(
    spark, tmp_path
):
    silver_path = str(tmp_path / "silver")
    updates_path = str(tmp_path / "updates")

    def upsert(*records):
        silver.upsert_latest_records(
            create_dataframe(spark, records, BRONZE_SCHEMA), silver_path
        )

    def run_and_collect_updates(version):
        config = StreamRun(str(tmp_path / "progress"), catch_up=True)
        silver.start_silver_window_updates(
            spark, silver_path, updates_path, config
        ).awaitTermination()
        updates_df = silver.read_window_history(spark, updates_path).where(
            col("silver_version") == version
        )
        return [
            (row.record_count, row.avg_cost)
            for row in updates_df.orderBy("window_start").collect()
        ]

    upsert(make_patient("A", "2025-01-01T08:00"), make_patient("B", "2025-01-01T09:00"))
    assert run_and_collect_updates(1) == [(1, 100.0)] * 10
    compact_silver(spark, silver_path)
    assert run_and_collect_updates(2) == []
    upsert(make_patient("A", "2025-01-01T10:00"))
    upsert(make_patient("A", "2025-01-01T11:00", cost=7.0))
    assert run_and_collect_updates(4) == [(0, None)] * 5 + [(1, 7.0)] * 5


def test_latest_window_updates_match_batch_stats_of_merged_table(spark, awkward_dir):
    history_df = queries.stream_live_silver_updates(spark, awkward_dir)
    assert {row.silver_version for row in history_df.collect()} == {1, 2, 3, 4}
    latest_df = latest_per_key(history_df, ["window_start"], ["silver_version"]).drop(
        "silver_version"
    )
    merged_df = layer_queries.silver_merge_refresh(spark, awkward_dir)
    expected_df = compute_sliding_window_stats(
        merged_df, "ingestion_timestamp", "cost"
    ).drop("cost_count")
    assert_same_rows(
        collect_dicts(latest_df.where("record_count > 0")), collect_dicts(expected_df)
    )


def test_message_ids_are_unique_across_kafka_partitions(spark):
    kafka_df = spark.range(4).selectExpr(
        "int(id % 2) AS partition",
        "id div 2 AS offset",
        "current_timestamp() AS timestamp",
        """encode('{"gender": "é"}', 'utf-8') AS value""",
    )
    genders = collect_as_map(
        decode_messages(as_messages(kafka_df)), "message_id", "gender"
    )
    assert list(genders.values()) == ["é"] * 4
