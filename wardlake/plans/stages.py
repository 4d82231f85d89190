"""Pipeline stages that move data between lakehouse tables and record their lineage."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.governance.lineage import MASKING_TYPE, LineageStep, record_lineage
from wardlake.governance.privacy import export_for_research
from wardlake.ml import training
from wardlake.plans import bronze, gold, silver
from wardlake.sources.files import HadoopFileSystems
from wardlake.sources.lake import Lake
from wardlake.sources.tables import read_table, replace_table
from wardlake.streaming.feeds import start_ingestion
from wardlake.streaming.sinks import StreamRun
from wardlake.streaming.sources import read_messages


@dataclass(frozen=True)
class Stages:
    """Runs pipeline stages, recording their actual inputs and outputs as lineage only on success.

    `purpose` describes the lineage entries. `at`, if given, overrides the current time.
    """

    spark: SparkSession
    lake: Lake
    purpose: str | None = None
    at: datetime | None = None

    def record(self, transform_type: str, sources: Sequence[str], target: str) -> None:
        """Record lineage from each path in `sources` to the `target` path."""
        name_of = self.lake.name_of
        steps = [
            LineageStep(name_of(path), name_of(target), transform_type, self.purpose)
            for path in sources
        ]
        record_lineage(self.spark, self.lake.lineage, steps, self.at)

    def ingest(
        self,
        source_path: str,
        source_system: str,
        extra_fields: StructType | None = None,
        infer: bool = False,
    ) -> DataFrame:
        """Append source files to Bronze and return the ingestion receipts."""
        receipts = bronze.ingest(
            self.spark,
            source_path,
            source_system,
            self.lake.bronze,
            self.at,
            extra_fields,
            infer,
        )
        self.record("INGEST", [source_path], self.lake.bronze)
        return receipts

    def take_messages(
        self,
        source_format: str,
        location: str,
        checkpoint_path: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Append to Bronze the messages received since the last run with this checkpoint."""
        messages = read_messages(self.spark, source_format, location, options)
        stream_config = StreamRun(checkpoint_path, catch_up=True)
        start_ingestion(messages, self.lake.streamed, stream_config).awaitTermination()
        self.record("INGEST", [location], self.lake.streamed)

    def refresh_silver(self) -> None:
        """Merge all batch and streaming Bronze records into Silver."""
        lake, sources = self.lake, self._raw_tables()
        silver.refresh_silver(
            self.spark, lake.bronze, lake.silver, streamed_path=lake.streamed
        )
        self.record("NORMALIZE", sources, lake.silver)

    def merge_new_days(self, before: date | None = None) -> silver.MergeReport:
        """Incrementally merge Bronze days with new batch or streaming records into Silver."""
        lake, sources = self.lake, self._raw_tables()
        report = silver.merge_new_days(
            self.spark, lake.bronze, lake.silver, before, lake.streamed
        )
        self.record("NORMALIZE", sources, lake.silver)
        return report

    def refresh_gold(self) -> DataFrame:
        """Rebuild and return the Gold table."""
        summary = gold.refresh_gold(
            self.spark, self.lake.silver, self.lake.gold, self.at
        )
        self.record("AGGREGATE", [self.lake.silver], self.lake.gold)
        return summary

    def derive(
        self,
        transform_type: str,
        source: str,
        target: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to the `source` table and overwrite `target` with the result."""
        replace_table(transform(read_table(self.spark, source)), target)
        self.record(transform_type, [source], target)

    def export_history(self, extract_path: str, salt: str) -> DataFrame:
        """Write and return a masked extract of all batch-loaded records."""
        records = bronze.read_bronze(self.spark, self.lake.bronze)
        extract = export_for_research(records, extract_path, salt)
        self.record(MASKING_TYPE, [self.lake.bronze], extract_path)
        return extract

    def train_cost_model(self) -> training.Training:
        """Train, save and log the cost model."""
        return self._train(training.train_cost_model, self.lake.cost_model)

    def train_readmission_model(
        self, outcomes: DataFrame | None = None
    ) -> training.Training:
        """Train, save and log the readmission classifier."""
        return self._train(
            training.train_readmission_model, self.lake.readmission_model, outcomes
        )

    def retrain_models(self) -> bool:
        """Train both models, continuing if the first fails, and return whether both were saved."""
        lake = self.lake
        model_paths = {"cost": lake.cost_model, "readmission": lake.readmission_model}
        saved = training.retrain_models(
            self.spark, lake.silver, [*model_paths.items()], lake.run_log
        )
        for model_path, is_saved in zip(model_paths.values(), saved):
            if is_saved:
                self.record("TRAIN", [lake.silver], model_path)
        return all(saved)

    def _train(
        self,
        train_fn: Callable[..., training.Training],
        model_path: str,
        *extra_args: DataFrame | None,
    ) -> training.Training:
        result = train_fn(
            self.spark, self.lake.silver, model_path, self.lake.run_log, *extra_args
        )
        if result.forest:
            self.record("TRAIN", [self.lake.silver], model_path)
        return result

    def _raw_tables(self) -> list[str]:
        """Return the existing Bronze paths. Create an empty batch directory if the lake is streaming-only."""
        fs = HadoopFileSystems(self.spark)
        existing_paths = [*filter(fs.exists, (self.lake.bronze, self.lake.streamed))]
        if not existing_paths:
            raise FileNotFoundError(f"nothing has been ingested below {self.lake.root}")
        if self.lake.bronze not in existing_paths:
            fs.make_folder(self.lake.bronze)
        return existing_paths
