"""Train, persist and score MLlib random forest models.

Categorical features are target encoded: each category is replaced by its mean training label.
This orders categories the same way a tree would, but uses a lookup join instead of one bin per
value, so there is no limit on cardinality.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from wardlake.ml.features import (
    SEED,
    join_category_value,
    columns_of_type,
    is_complete,
    filter_complete_rows,
)
from wardlake.ml.labels import LABEL_COLUMN
from wardlake.operators.lookups import SizedDataFrame, checkpoint_with_size
from wardlake.plans.silver import PATIENT_KEY
from wardlake.schemas import DOUBLE, TEXT, record
from wardlake.sources.files import HadoopFileSystems, join
from wardlake.sources.versions import Versions

# Number of quantile bins used to find a feature's candidate split thresholds (maxBins).
SPLIT_QUANTILES = 128
ROWS_PER_TASK = 500_000
MIN_TASKS = 8

_ENCODING_SCHEMA = record(column_name=TEXT, category=TEXT, code=DOUBLE)
_SPEC_FILE = "spec.json"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class ModelNotFoundError(FileNotFoundError):
    """Raised when no saved model exists at the requested path."""


class NoTrainingRowsError(ValueError):
    """Raised when no row has values for all feature and label columns."""


@dataclass(frozen=True)
class ForestSpec:
    """Label, features and hyperparameters of a random forest."""

    name: str
    label: str
    features: tuple[str, ...]
    is_classifier: bool = False
    trees: int = 20
    depth: int = 5
    seed: int = SEED

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature and label columns required for training."""
        return (*self.features, self.label)

    @property
    def metric(self) -> str:
        """The name of the evaluation metric."""
        return "auc" if self.is_classifier else "rmse"

    @property
    def estimator(self) -> type[RandomForestClassifier | RandomForestRegressor]:
        """The MLlib estimator class used for training."""
        return RandomForestClassifier if self.is_classifier else RandomForestRegressor


COST_FOREST = ForestSpec(
    "cost-forest", "cost", ("age", "gender", "department", "diagnosis_code")
)
READMISSION_FOREST = ForestSpec(
    "readmission-forest",
    LABEL_COLUMN,
    ("age", "gender", "department", "cost"),
    is_classifier=True,
)
ADMISSION_FOREST = ForestSpec(
    "readmission-30day-forest",
    LABEL_COLUMN,
    (*READMISSION_FOREST.features, "prior_admissions"),
    is_classifier=True,
)


class LabelRange(NamedTuple):
    """Minimum, mean and maximum of the training labels."""

    least: float
    mean: float
    greatest: float


@dataclass(frozen=True)
class CategoryEncoding:
    """Target encoding: a `code` per `column_name` and `category`, or the global mean if unseen."""

    categories: SizedDataFrame
    labels: LabelRange

    @classmethod
    def learn(
        cls, train_df: DataFrame, spec: ForestSpec, label_range: LabelRange
    ) -> Self:
        """Compute the mean label per category from the complete rows in `train_df`."""
        entries = [
            struct(lit(name), col(name))
            for name in columns_of_type(train_df, spec.features, "string")
        ]
        entry_type = "struct<column_name: string, category: string>"
        entry_array = array(*(entry.cast(entry_type) for entry in entries))
        # Cast to float to drop the low-order digits, which vary with summation order.
        code = avg(spec.label).cast("float").cast("double").alias("code")
        exploded_df = train_df.select(
            inline(entry_array.cast(f"array<{entry_type}>")), spec.label
        )
        return cls(
            checkpoint_with_size(
                exploded_df.groupBy("column_name", "category").agg(code)
            ),
            label_range,
        )

    def assemble(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the `_features` vector to a batch or streaming DataFrame."""
        encoded_cols = {
            name: f"_{name}_code" for name in columns_of_type(df, features, "string")
        }
        for name, encoded_col in encoded_cols.items():
            df = join_category_value(
                df, self.categories, name, col("code").alias(encoded_col)
            )
            df = df.withColumn(
                encoded_col, coalesce(encoded_col, lit(self.labels.mean))
            )
        input_cols = [encoded_cols.get(name, name) for name in features]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="_features", handleInvalid="keep"
        )
        return assembler.transform(df).drop(*encoded_cols.values())


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its category encoding."""

    spec: ForestSpec
    encoding: CategoryEncoding
    trees: RandomForestClassificationModel | RandomForestRegressionModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the prediction, or the positive-class probability for a classifier.

        Supports batch and streaming DataFrames. The output is null if and only if a feature is
        missing. Rows with unseen categories are still scored.
        """
        if self.spec.is_classifier:
            prediction = vector_to_array(col("_probability"))[1]
        else:
            # Clamp to the label range: a tree with an empty bootstrap sample always predicts 0.
            min_label, _, max_label = map(lit, self.encoding.labels)
            prediction = F.least(F.greatest("_prediction", min_label), max_label)
        prediction_or_null = when(is_complete(df, self.spec.features), prediction)
        scored_df = self.trees.transform(self.encoding.assemble(df, self.spec.features))
        return scored_df.select(*df.columns, prediction_or_null.alias(output_col))

    def importances(self) -> dict[str, float]:
        """Return the normalized impurity-based importance of each feature."""
        return dict(
            zip(self.spec.features, self.trees.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, model_path: str) -> str:
        """Publish this model as a new version at `model_path` and return the version's directory.

        The previous version remains current until the new one is fully written.
        """
        version_store = Versions(spark, model_path)
        categories = self.encoding.categories
        current_version = version_store.current()
        version_dir = version_store.new_folder()
        metadata = {
            "spec": asdict(self.spec),
            "labels": self.encoding.labels,
            "categories": {
                "rows": categories.rows,
                "size_bytes": categories.size_bytes,
            },
        }
        HadoopFileSystems(spark).write_line(
            join(version_dir, _SPEC_FILE), json.dumps(metadata)
        )
        categories.frame.write.parquet(join(version_dir, "categories"))
        self.trees.save(join(version_dir, "trees"))
        return version_store.publish(version_dir, current_version, notes={}).path

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Self:
        """Load the current model at `model_path`, or a specific version given its logged path."""
        fs = HadoopFileSystems(spark)
        current_version = Versions(spark, model_path).current()
        version_dir = current_version.path if current_version else model_path
        if not fs.exists(join(version_dir, _SPEC_FILE)):
            raise ModelNotFoundError(
                f"no model has been saved at {model_path}; train one first"
            )
        metadata = json.loads(fs.first_line(join(version_dir, _SPEC_FILE)))
        spec = ForestSpec(
            **{**metadata["spec"], "features": tuple(metadata["spec"]["features"])}
        )
        categories_df = spark.read.schema(_ENCODING_SCHEMA).parquet(
            join(version_dir, "categories")
        )
        categories = SizedDataFrame(categories_df, **metadata["categories"])
        encoding = CategoryEncoding(categories, LabelRange(*metadata["labels"]))
        if spec.is_classifier:
            return cls(
                spec,
                encoding,
                RandomForestClassificationModel.load(join(version_dir, "trees")),
            )
        return cls(
            spec, encoding, RandomForestRegressionModel.load(join(version_dir, "trees"))
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data and its fitted encoding, reusable across models."""

    rows: DataFrame
    encoding: CategoryEncoding

    @classmethod
    def of(cls, patients_df: DataFrame, spec: ForestSpec) -> Self:
        """Build a training set from the complete rows of `patients_df`."""
        complete_df = filter_complete_rows(patients_df, spec.columns)
        row_count, *label_stats = complete_df.agg(
            *(f(spec.label) for f in (count, F.min, avg, F.max))
        ).first()
        if not row_count:
            raise NoTrainingRowsError(
                f"{spec.name} has no training row with all of {spec.columns}"
            )
        encoding = CategoryEncoding.learn(complete_df, spec, LabelRange(*label_stats))
        # Bootstrap sampling depends on row order. Partition and sort by a content hash so the
        # same seed produces the same model regardless of file layout or task retries.
        sorted_df = (
            encoding.assemble(
                complete_df.select(PATIENT_KEY, *spec.columns), spec.features
            )
            .select(
                xxhash64(PATIENT_KEY, *spec.columns).alias("_order"),
                "_features",
                spec.label,
            )
            .repartition(max(MIN_TASKS, math.ceil(row_count / ROWS_PER_TASK)), "_order")
            .sortWithinPartitions("_order")
        )
        return cls(sorted_df, encoding)

    def fit(self, spec: ForestSpec) -> Forest:
        """Fit a random forest, training each tree on a bootstrap sample of the rows."""
        estimator = spec.estimator(
            featuresCol="_features",
            labelCol=spec.label,
            predictionCol="_prediction",
            numTrees=spec.trees,
            maxDepth=spec.depth,
            maxBins=SPLIT_QUANTILES,
            seed=spec.seed,
        )
        if not spec.is_classifier:
            # With so few features, sampling a third would often miss the only predictive one.
            estimator.setFeatureSubsetStrategy("all")
            return Forest(spec, self.encoding, estimator.fit(self.rows))
        estimator.setParams(probabilityCol="_probability", rawPredictionCol="_votes")
        model = estimator.fit(
            self.rows.withMetadata(spec.label, _BINARY_LABEL_METADATA)
        )
        # Copy to drop the training summary, which would ship the SparkSession to each scoring task.
        return Forest(spec, self.encoding, model.copy())


def fit_forest(patients_df: DataFrame, spec: ForestSpec) -> Forest:
    """Fit the category encoding and random forest on the complete rows of `patients_df`."""
    return TrainingSet.of(patients_df, spec).fit(spec)
