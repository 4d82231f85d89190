"""Helpers for building small inputs and for comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.sources.datasets import TABLE_SCHEMAS, table_path


def get_shared_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet, creating empty tables for any missing from `tables`."""
    for table, schema in TABLE_SCHEMAS.items():
        write_parquet(
            Path(table_path(str(data_dir), table)), tables.get(table, []), schema
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def make_patient(
    patient_id: str | None, ingested_at: str = "2025-01-01T08:00", **fields
) -> dict:
    """Build a raw patient record with valid defaults, overridden by `fields`."""
    return {
        "patient_id": patient_id,
        "name": "TEST PATIENT",
        "age": 40,
        "gender": "F",
        "department": "CARDIOLOGY",
        "diagnosis_code": "I10",
        "admission_date": parse_utc(ingested_at).date(),
        "blood_pressure": "120/80",
        "cost": 100.0,
        "ingestion_timestamp": parse_utc(ingested_at),
        "source_system": "EHR",
        "ingestion_date": parse_utc(ingested_at).date(),
        "record_seq": 1,
        **fields,
    }


def compute_pairwise_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores_and_labels = list(scores_and_labels)
    positives = np.array([score for score, label in scores_and_labels if label == 1])
    negatives = np.array([score for score, label in scores_and_labels if label == 0])
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = collect_dicts(df.select(key_col, value_col))
    mapping = {row[key_col]: row[value_col] for row in rows}
    assert len(mapping) == len(rows), f"{key_col} isn't unique"
    return mapping


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against a dataset's tables and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match, ignoring order and floating-point rounding differences."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[column], expected_row[column]) for column in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: dict) -> tuple:
    exact_values, float_values = [], []
    for _, value in sorted(row.items()):
        if isinstance(value, float) and math.isfinite(value):
            exact_values.append("number")
            float_values.append(value)
        else:
            exact_values.append(
                repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
            )
    return exact_values, float_values


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
