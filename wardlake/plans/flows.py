"""Multi-stage pipelines outside the nightly run: stream-to-Gold and the research release."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wardlake.functions.numbers import finite_or_null
from wardlake.governance.lineage import MASKING_TYPE, read_lineage_history
from wardlake.governance.privacy import research_view
from wardlake.operators.lookups import checkpoint_with_size
from wardlake.plans.stages import Stages
from wardlake.quality.validation import failing_rows, passing_rows
from wardlake.schemas import DOUBLE, record
from wardlake.sources.files import HadoopFileSystems
from wardlake.sources.lake import Lake
from wardlake.sources.tables import read_table


def run_stream_to_gold(
    spark: SparkSession,
    source_format: str,
    location: str,
    lake: Lake,
    checkpoint_path: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest pending messages, refresh Silver from all of Bronze and return the rebuilt Gold table.

    See `read_messages` for the source arguments. Later or restarted runs that use the same
    `checkpoint_path` store each message exactly once.
    """
    runner = Stages(spark, lake, "message run")
    runner.take_messages(source_format, location, checkpoint_path, options)
    runner.refresh_silver()
    return runner.refresh_gold()


def run_release(
    spark: SparkSession, lake: Lake, salt: str, at: datetime | None = None
) -> None:
    """Refresh Silver and Gold, quarantine invalid rows and export the rest, masked with `salt`.

    Raises on the first failed stage. Only the stages before it are recorded in the lineage log.
    """
    runner = Stages(spark, lake, "research release", at)
    runner.refresh_silver()
    runner.refresh_gold()
    runner.derive("FILTER", lake.silver, lake.valid, passing_rows)
    runner.derive("QUARANTINE", lake.silver, lake.quarantine, failing_rows)
    runner.derive(
        MASKING_TYPE,
        lake.valid,
        lake.research_export,
        partial(research_view, salt=salt),
    )


def lineage_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each lineage entry with its tables' current row counts and the target's billing total.

    The metrics are null for anything other than the lake's own patient tables.
    """
    patient_paths = (
        lake.bronze,
        lake.streamed,
        lake.silver,
        lake.valid,
        lake.quarantine,
    )
    billing_columns = dict.fromkeys((*patient_paths, lake.research_export), "cost") | {
        lake.gold: "total_billing"
    }

    def compute_totals(path: str) -> DataFrame:
        df = read_table(spark, path, record(**{billing_columns[path]: DOUBLE}))
        totals = df.agg(
            lit(lake.name_of(path)),
            count("*"),
            F.sum(finite_or_null(billing_columns[path])),
        )
        return totals.toDF("name", "rows", "billing")

    totals = checkpoint_with_size(
        reduce(
            DataFrame.union,
            map(
                compute_totals, filter(HadoopFileSystems(spark).exists, billing_columns)
            ),
        )
    )
    sources = totals.for_join().toDF("source_name", "source_rows", "source_billing")
    targets = totals.for_join().toDF("target_name", "target_rows", "target_billing")
    lineage = read_lineage_history(spark, lake.lineage).join(
        sources, "source_name", "left"
    )
    return lineage.join(targets, "target_name", "left").select(
        "transform_type",
        "source_name",
        "target_name",
        "source_rows",
        "target_rows",
        "target_billing",
    )
