"""Tests for masking, research exports and the lineage log. Patient data and salts are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import collect_dicts, collect_as_map, make_patient, parse_utc
from wardlake.governance import queries
from wardlake.governance.lineage import (
    LineageStep,
    read_lineage_history,
    record_lineage,
)
from wardlake.governance.privacy import (
    REDACTED,
    export_for_research,
    mask_patients,
    redact,
)
from wardlake.schemas import BRONZE_SCHEMA, LINEAGE_ENTRY_SCHEMA
from wardlake.sources.frames import create_dataframe


@pytest.fixture
def records(spark):
    return create_dataframe(
        spark, [make_patient("PAT_4711", age=47, blood_pressure=None)], BRONZE_SCHEMA
    )


def test_mask_patients_skips_missing_columns(records):
    assert mask_patients(records.select("age")).columns == ["age", "age_range"]
    assert mask_patients(records.select("cost")).columns == ["cost"]
    masked_df = mask_patients(records.select("patient_id", "age"), drop_source=True)
    assert masked_df.columns == ["patient_id_hash", "age_range"]


def test_redact_replaces_nulls_ignores_missing_columns_and_is_idempotent(records):
    redacted_df = redact(records, ["blood_pressure", "ssn"])
    assert collect_dicts(redacted_df) == [
        {**collect_dicts(records)[0], "blood_pressure": REDACTED}
    ]
    assert collect_dicts(
        redact(redacted_df, ["blood_pressure", "ssn"])
    ) == collect_dicts(redacted_df)


def test_research_exports_are_deidentified_and_unlinkable_across_salts(
    records, tmp_path
):
    tokens = {
        export_for_research(records, str(tmp_path / str(i)), salt).first().patient_token
        for i, salt in enumerate(["pepper-one", "pepper-two"])
    }
    assert len(tokens) == 2
    exported_rows = [
        pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    exported_text = repr(exported_rows) + repr(
        [file.read_text() for file in tmp_path.rglob("*.json")]
    )
    assert "45-49" in exported_text
    assert not any(
        sensitive_value in exported_text
        for sensitive_value in ("PAT_4711", "PATIENT", "pepper", "'age'")
    )


def test_research_export_requires_salt(records, tmp_path):
    with pytest.raises(ValueError, match="salt"):
        export_for_research(records, str(tmp_path / "extract"), "")


def test_lineage_log_starts_empty_and_is_append_only(spark, tmp_path):
    log_path = str(tmp_path / "lineage")
    recorded_at = parse_utc("2025-04-01T00:00:00.000001")
    history_df = read_lineage_history(spark, log_path)
    assert (history_df.count(), history_df.schema) == (0, LINEAGE_ENTRY_SCHEMA)
    record_lineage(spark, log_path, [LineageStep("a", "b", "COPY")], recorded_at)
    original_contents = {
        file: file.read_bytes() for file in Path(log_path).glob("*.json")
    }
    record_lineage(spark, log_path, [LineageStep("a", "b", "COPY", "")], recorded_at)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    history_df = read_lineage_history(spark, log_path)
    assert collect_as_map(history_df, "description", "recorded_at") == {
        None: recorded_at,
        "": recorded_at,
    }


def test_export_is_unmasked_if_any_lineage_path_is_unmasked(spark, awkward_dir):
    exports = queries.lineage_unmasked_exports(spark, awkward_dir).collect()
    exposure_by_export = {
        row.export_name: (row.status, row.unmasked_hops) for row in exports
    }
    assert exposure_by_export["exports/masked"] == ("masked", None)
    assert exposure_by_export["exports/twice:named"] == ("unmasked", 2)
    assert exposure_by_export["exports/late"] == ("unmasked", 4)
    assert (
        exposure_by_export["exports/first"]
        == exposure_by_export["exports/alone"]
        == ("unrelated", None)
    )
