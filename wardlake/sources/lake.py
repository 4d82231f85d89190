"""Storage locations of a lakehouse's tables, logs and models."""

from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import SparkSession

from wardlake.sources.files import join, literal
from wardlake.sources.scratch import new_folder


@dataclass(frozen=True)
class Lake:
    """Lakehouse storage locations. Each may be any path or URI that Spark can write to."""

    root: str
    bronze: str
    streamed: str
    silver: str
    valid: str
    quarantine: str
    gold: str
    research_export: str
    quality_reports: str
    lineage: str
    run_log: str
    cost_model: str
    readmission_model: str

    def __post_init__(self) -> None:
        for location in astuple(self):
            if literal(location) != location:
                raise ValueError(
                    f"Spark would write to {location} but read it as a glob pattern"
                )

    def name_of(self, location: str) -> str:
        """Return a location's lineage name: root-relative if under the root, else the full path."""
        return location.removeprefix(join(self.root, "")).rstrip("/")

    @classmethod
    def under(cls, root: str) -> Self:
        """Return the default directory layout under `root`."""
        return cls(
            root=root,
            bronze=join(root, "bronze/patients"),
            streamed=join(root, "bronze/messages"),
            silver=join(root, "silver/patients"),
            valid=join(root, "silver/valid"),
            quarantine=join(root, "silver/quarantine"),
            gold=join(root, "gold/patient_summary"),
            research_export=join(root, "exports/research"),
            quality_reports=join(root, "logs/quality"),
            lineage=join(root, "logs/lineage"),
            run_log=join(root, "logs/training"),
            cost_model=join(root, "models/cost"),
            readmission_model=join(root, "models/readmission"),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return paths for a new, empty lakehouse in the cluster's shared scratch directory."""
        return cls.under(new_folder(spark, "lake"))
