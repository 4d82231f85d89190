"""End-to-end CLI tests, from generating synthetic patients to scoring requests."""

import hashlib

import pytest

from tests.support import assert_matches_sql, collect_as_map
from wardlake.cli import main, discover_queries
from wardlake.governance.lineage import classify_export_exposure, read_lineage_history
from wardlake.plans.silver import restore_silver
from wardlake.sources.datasets import load, table_path
from wardlake.sources.lake import Lake
from wardlake.sources.tables import read_table
from wardlake.streaming.queries import STREAM_COST_ALERTS_SQL


@pytest.fixture(autouse=True)
def restored_time_zone(configure):
    """Restore the shared session's time zone so the CLI's UTC setting doesn't leak into other tests."""
    configure("spark.sql.session.timeZone", "UTC")


def test_batch_pipeline_runs_end_to_end(spark, tmp_path, awkward_dir, capsys):
    csv_path, root, scores_path = (
        str(tmp_path / name) for name in ("made.csv", "lake", "answers")
    )
    main(["generate", csv_path, "--rows", "500"])
    main(["ingest", root, csv_path, "DEMO", "--at", "2025-04-01T08:00"])
    main(["silver", root])
    assert "inserted=500" in capsys.readouterr().out
    main(["silver", root, "--full"])
    main(["unused", root, "--keep", "1"])
    assert len(capsys.readouterr().out.splitlines()) == 1
    main(["gold", root])
    assert (
        read_table(spark, Lake.under(root).gold)
        .groupBy()
        .sum("patient_count")
        .first()[0]
        == 500
    )
    main(["train", root, "cost"])
    main(["train", root, "both"])
    main(
        [
            "score",
            root,
            table_path(awkward_dir, "score_requests"),
            scores_path,
            "--risk",
        ]
    )
    scored_df = spark.read.parquet(scores_path)
    assert (
        scored_df.where("risk BETWEEN 0 AND 1").count()
        == scored_df.where("scored").count()
        > 0
    )


def test_schema_evolution_propagates_extra_field_to_silver(spark, tmp_path):
    root = str(tmp_path / "lake")
    csv_path = tmp_path / "made.csv"
    for patient_id, options in (
        ("A", []),
        ("B", ["--extra-fields", "readmitted int"]),
        ("C", []),
    ):
        csv_path.write_text(f"patient_id,readmitted\n{patient_id},1\n")
        main(["ingest", root, str(csv_path), "DEMO", *options])
        main(["silver", root])
    silver_df = read_table(spark, Lake.under(root).silver)
    assert collect_as_map(silver_df, "patient_id", "readmitted") == {
        "A": None,
        "B": 1,
        "C": 1,
    }
    with pytest.raises(TypeError, match="already holds readmitted"):
        main(
            [
                "ingest",
                root,
                str(csv_path),
                "DEMO",
                "--extra-fields",
                "readmitted string",
            ]
        )


def test_masked_stream_uses_salt_file(spark, awkward_dir, tmp_path):
    salt_file = tmp_path / "salt"
    output_path = str(tmp_path / "feed")
    salt_file.write_text("made-up\n")
    options = [
        "--checkpoint",
        str(tmp_path / "progress"),
        "--catch-up",
        f"--salt-file={salt_file}",
    ]
    messages_path = table_path(awkward_dir, "patient_messages")
    main(
        ["stream", str(tmp_path / "lake"), "mask", messages_path, output_path, *options]
    )
    hashes = {row.patient_id_hash for row in read_table(spark, output_path).collect()}
    assert hashlib.sha256(b"made-upPAT_0").hexdigest() in hashes


def test_alert_stream_reads_baseline_from_silver(spark, awkward_dir, tmp_path):
    root, alerts_path, checkpoint_path = (
        str(tmp_path / name) for name in ("lake", "alerts", "progress")
    )
    restore_silver(load(spark, awkward_dir, "silver_patients"), Lake.under(root).silver)
    messages_path = table_path(awkward_dir, "patient_messages")
    main(
        [
            "stream",
            root,
            "alerts",
            messages_path,
            alerts_path,
            "--checkpoint",
            checkpoint_path,
            "--catch-up",
        ]
    )
    assert_matches_sql(
        read_table(spark, alerts_path), awkward_dir, STREAM_COST_ALERTS_SQL
    )


def test_silver_supports_streaming_upserts_and_reads(spark, tmp_path):
    root, csv_path, windows_path = (
        str(tmp_path / name) for name in ("lake", "made.csv", "windows")
    )
    main(["generate", csv_path, "--rows", "50"])
    main(["ingest", root, csv_path, "DEMO"])
    main(["upsert", root, "--catch-up", "--checkpoint", str(tmp_path / "merged")])
    main(
        [
            "follow",
            root,
            windows_path,
            "--catch-up",
            "--checkpoint",
            str(tmp_path / "followed"),
        ]
    )
    assert [row.record_count for row in read_table(spark, windows_path).collect()] == [
        50
    ] * 5


def test_merges_streamed_messages_and_records_export_lineage(
    spark, awkward_dir, tmp_path
):
    root = str(tmp_path / "lake")
    salt_file = tmp_path / "salt"
    lake = Lake.under(root)
    messages_path = table_path(awkward_dir, "patient_messages")
    salt_file.write_text("made-up")
    main(
        [
            "stream",
            root,
            "ingest",
            messages_path,
            "--catch-up",
            f"--checkpoint={tmp_path / 'progress'}",
        ]
    )
    main(["silver", root])
    assert {row.source_system for row in read_table(spark, lake.silver).collect()} == {
        "STREAM"
    }
    main(["messages", root, messages_path, f"--checkpoint={tmp_path / 'progress'}"])
    assert read_table(spark, lake.streamed).count() == 300
    main(["release", root, f"--salt-file={salt_file}"])
    main(["extract", root, f"{root}/exports/history", f"--salt-file={salt_file}"])
    exposure_df = classify_export_exposure(
        read_lineage_history(spark, lake.lineage), sensitive="bronze/patients"
    )
    assert collect_as_map(exposure_df, "export_name", "status") == {
        "exports/research": "masked",
        "exports/history": "masked",
    }


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    main(["query", "executive_kpis", awkward_dir, "--output", str(tmp_path / "kpis")])
    assert spark.read.parquet(str(tmp_path / "kpis")).first().total_patients > 0


def test_query_discovery_excludes_helpers():
    assert not discover_queries().keys() & {"load", "saved_model", "lake_with_silver"}
    with pytest.raises(SystemExit):
        main(["query", "load", "anywhere"])
