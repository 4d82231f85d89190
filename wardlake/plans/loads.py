"""Write-ahead log of a Bronze table's loads, stored in its `_ingests` directory.

Each load is logged *before* it writes data: it reserves a `record_seq` range and records its
ingestion dates and schema. Concurrent or interrupted loads therefore never share a sequence number,
and merges can always locate every row. A separate completion marker is written when a load finishes.
"""

import json
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlake.schemas import LONG, PATIENT, record
from wardlake.sources.files import HadoopFileSystems, join
from wardlake.sources.inference import DeliveredColumn
from wardlake.sources.journal import ConcurrentWriteError, Journal

_INITIAL_LOAD_ENTRY = {"next_seq": 0, "fields": PATIENT.jsonValue(), "delivered": []}


@dataclass(frozen=True)
class LoadState:
    """A load's earliest ingestion date (ISO format), rows written so far and completion status."""

    first_day: str
    rows: int
    is_finished: bool


class LoadLog:
    """Tracks the loads of one Bronze table. Load IDs are sequential and start at 1."""

    def __init__(self, spark: SparkSession, bronze_path: str):
        self._spark = spark
        self._files = HadoopFileSystems(spark)
        self._bronze_path = bronze_path
        self._journal = Journal(spark, join(bronze_path, "_ingests"))

    def count(self) -> int:
        """Return the number of loads started."""
        return self._journal.last_number()

    def fields(self, extra_fields: StructType | None = None) -> StructType:
        """Return the merged schema of all loads so far, with any new `extra_fields` appended."""
        return _extend_schema(self._entry(self.count()), extra_fields)

    def delivered(self) -> list[DeliveredColumn]:
        """Return the columns inferred by all loads so far."""
        return [
            DeliveredColumn(*column)
            for column in self._entry(self.count())["delivered"]
        ]

    def begin(
        self,
        seq_count: int,
        dates: Iterable[date],
        fields: StructType,
        delivered: Iterable[DeliveredColumn],
    ) -> tuple[int, int]:
        """Reserve `seq_count` sequence numbers and return the load ID and first reserved number."""
        self._files.make_folder(self._bronze_path)
        base_entry = {"days": sorted(day.isoformat() for day in dates)}
        while True:
            last_entry = self._entry(load_count := self.count())
            entry = base_entry | {
                "next_seq": last_entry["next_seq"] + seq_count,
                "fields": _extend_schema(last_entry, fields).jsonValue(),
                "delivered": sorted({*map(tuple, last_entry["delivered"]), *delivered}),
            }
            with suppress(ConcurrentWriteError):
                self._journal.write(load_count + 1, entry)
                return load_count + 1, last_entry["next_seq"]

    def finish(self, load_id: int) -> None:
        """Mark a load as complete and record its row count."""
        self._files.claim(
            self._finish_note(load_id), json.dumps({"rows": self._landed(load_id)})
        )

    def state(self, load_id: int) -> LoadState:
        """Return a load's progress. Only unfinished loads need a scan to count their rows."""
        first_day = self._entry(load_id)["days"][0]
        marker_path = self._finish_note(load_id)
        if self._files.exists(marker_path):
            return LoadState(
                first_day, json.loads(self._files.first_line(marker_path))["rows"], True
            )
        return LoadState(first_day, self._landed(load_id), False)

    def total_rows(self) -> int:
        """Return the total number of rows written by all loads."""
        return sum(self.state(load_id).rows for load_id in range(1, self.count() + 1))

    def _entry(self, load_id: int) -> dict[str, Any]:
        return self._journal.read(load_id) if load_id else _INITIAL_LOAD_ENTRY

    def _finish_note(self, load_id: int) -> str:
        return join(self._journal.folder, f"{load_id:010d}.finished")

    def _landed(self, load_id: int) -> int:
        """Count a load's rows, listing only the partitions for its ingestion dates."""
        entry = self._entry(load_id)
        seq = col("record_seq")
        partition_paths = (
            join(self._bronze_path, f"ingestion_date={day}") for day in entry["days"]
        )
        existing_paths = [*filter(self._files.exists, partition_paths)]
        in_seq_range = seq < entry["next_seq"]
        if load_id > 1:
            in_seq_range &= seq >= self._entry(load_id - 1)["next_seq"]
        reader = self._spark.read.schema(record(record_seq=LONG))
        return (
            reader.parquet(*existing_paths).where(in_seq_range).count()
            if existing_paths
            else 0
        )


def _extend_schema(
    entry: dict[str, Any], extra_fields: StructType | None
) -> StructType:
    types = {
        field.name: field.dataType for field in StructType.fromJson(entry["fields"])
    }
    for field in extra_fields or ():
        if types.setdefault(field.name, field.dataType) != field.dataType:
            raise TypeError(f"Bronze already holds {field.name} as {types[field.name]}")
    return record(**types)
