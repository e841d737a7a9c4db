"""Learners backed by MLlib regressors, all fitted on a shared cache of feature vectors."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.expressions import constant_array, filled, quote, balanced_sum
from tickloom.functions.frames import aggregate, cached, select_columns, require_columns
from tickloom.operators.metrics import PREDICTION
from tickloom.operators.splits import FOLD
from tickloom.session import run_concurrently
from tickloom.sources.scratch import scratch_root
from tickloom.sources.tables import read_parameters, write_parameters
from tickloom.spec import PanelSpec

VECTOR, LABEL = "_vector", "_label"
MIN_PARTITION_CELLS = 1_000_000
MAX_PARTITION_CELLS = 32_000_000
GUIDE_CELLS = 16_000_000
GUIDE_DEPTH = 10
GUIDE_BINS = 64

_INPUTS_SCHEMA = "position int, column_name string, fill_value double"


def vector_stages(fills: Mapping[str, float], output: str) -> PipelineModel:
    """Build a pipeline that imputes the columns in `fills` and assembles them into a vector column."""
    inputs = [f"_input_{index}" for index in range(len(fills))]
    fill_exprs = ", ".join(
        f"{filled(*item)} AS {name}" for name, item in zip(inputs, fills.items())
    )
    impute_stage = SQLTransformer(statement=f"SELECT *, {fill_exprs} FROM __THIS__")
    drop_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(inputs)}) FROM __THIS__"
    )
    return PipelineModel(
        [impute_stage, VectorAssembler(inputCols=inputs, outputCol=output), drop_stage]
    )


def _with_vector(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    fill_exprs = ", ".join(filled(*item) for item in fills.items())
    return df.withColumn(VECTOR, array_to_vector(F.expr(f"array({fill_exprs})")))


def partition_count(cells: int) -> int:
    """Return the number of partitions, kept low for small tables as each partition sends its own split statistics."""
    return math.ceil(
        max(math.sqrt(cells / MIN_PARTITION_CELLS), cells / MAX_PARTITION_CELLS)
    )


def _partition_by_hash(vectors: DataFrame, cells: int, row_id: str) -> DataFrame:
    return vectors.repartition(partition_count(cells), row_id).sortWithinPartitions(
        row_id
    )


def _partition_by_leaf(vectors: DataFrame, cells: int, row_id: str) -> DataFrame:
    """Repartition the vectors evenly, sorted by their leaf index in an auxiliary decision tree (the guide tree).

    Rows that share a guide tree leaf tend to share nodes in other trees fitted on the same target. Each partition
    therefore holds statistics for few nodes, and consecutive rows update the same ones. Like range partition
    bounds, the guide tree is derived from a sample and only affects row placement.
    """
    stride = math.ceil(cells / GUIDE_CELLS)
    sample_df = vectors.filter(f"pmod(xxhash64({row_id}), {stride}) = 0")
    tree = DecisionTreeRegressor(
        featuresCol=VECTOR,
        labelCol=LABEL,
        maxDepth=GUIDE_DEPTH,
        maxBins=GUIDE_BINS,
        seed=0,
    )
    with cached(
        _partition_by_hash(sample_df, cells // stride, row_id)
    ) as cached_sample_df:
        if cached_sample_df.isEmpty():
            return _partition_by_hash(vectors, cells, row_id)
        model = tree.fit(cached_sample_df).setPredictionCol("").setLeafCol("_leaf")
        leaf_counts = dict(
            model.transform(cached_sample_df).groupBy("_leaf").count().collect()
        )

    offsets = list(
        accumulate(
            (leaf_counts.get(leaf, 0) for leaf in range((model.numNodes + 1) // 2)),
            initial=0,
        )
    )
    bounds = constant_array(offsets, "bigint")
    n_partitions = partition_count(cells)
    leaf_start = f"{bounds}[int(_leaf)]"
    leaf_end = f"{bounds}[int(_leaf) + 1]"
    # Hash each row to a position within its leaf, so that a large leaf is spread over several partitions.
    position = (
        f"{leaf_start} + pmod(hash({row_id}), greatest({leaf_end} - {leaf_start}, 1))"
    )
    partitioned_df = model.transform(vectors).repartitionById(
        n_partitions, F.expr(f"int(({position}) * {n_partitions} / {offsets[-1]})")
    )
    return partitioned_df.sortWithinPartitions("_leaf", row_id).drop("_leaf")


def training_vectors(
    rows: DataFrame,
    n_rows: int,
    fills: Mapping[str, float],
    spec: PanelSpec,
    clustered: bool = False,
) -> DataFrame:
    """Return each row's feature vector, label and fold, partitioned by hash or, if `clustered`, by guide tree leaf.

    MLlib's random sampling depends on partitioning and row order, so both are derived from the data alone,
    independently of the cluster configuration.
    """
    sc = rows.sparkSession.sparkContext
    cells = n_rows * len(fills)
    if sc.getCheckpointDir() is None:
        # Boosting only truncates its growing lineage if a checkpoint directory is set.
        sc.setCheckpointDir(scratch_root(rows.sparkSession))
    vectors = select_columns(
        _with_vector(rows, fills),
        [spec.row_id, VECTOR, FOLD],
        **{LABEL: quote(spec.target)},
    )
    return (_partition_by_leaf if clustered else _partition_by_hash)(
        vectors, cells, quote(spec.row_id)
    ).drop(spec.row_id)


def slice_vectors(vectors: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Keep only the features at `indices` in each vector."""
    slicer = VectorSlicer(inputCol="_all", outputCol=VECTOR, indices=list(indices))
    return slicer.transform(vectors.withColumnRenamed(VECTOR, "_all")).drop("_all")


def _mean_prediction(
    members: Sequence[Transformer],
    vectors: DataFrame,
    keep_cols: Sequence[str],
    output: str,
) -> DataFrame:
    prediction_cols = [f"_member_{index}" for index in range(len(members))]
    for member, name in zip(members, prediction_cols):
        vectors = member.transform(vectors, {member.predictionCol: name})
    return select_columns(
        vectors,
        keep_cols,
        **{output: f"{balanced_sum(prediction_cols)} / {len(prediction_cols)}"},
    )


@dataclass(frozen=True)
class MllibModel:
    """An averaging ensemble of fitted MLlib models, with their input column names and fill values."""

    fills: Mapping[str, float]
    members: Sequence[Transformer]

    def predict(self, df: DataFrame, output: str = PREDICTION) -> DataFrame:
        vectors = _with_vector(
            require_columns(df, self.fills, "the table to score"), self.fills
        )
        return _mean_prediction(
            self.members,
            vectors,
            [name for name in df.columns if name != output],
            output,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        inputs = [(position, *item) for position, item in enumerate(self.fills.items())]
        run_concurrently(
            spark,
            lambda: write_parameters(spark, inputs, _INPUTS_SCHEMA, f"{path}/inputs"),
            lambda: PipelineModel(list(self.members))
            .write()
            .session(spark)
            .overwrite()
            .save(f"{path}/members"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MllibModel:
        inputs, members = run_concurrently(
            spark,
            lambda: read_parameters(
                spark, _INPUTS_SCHEMA, f"{path}/inputs"
            ).to_pydict(),
            lambda: PipelineModel.read().session(spark).load(f"{path}/members").stages,
        )
        return cls(dict(zip(inputs["column_name"], inputs["fill_value"])), members)


class VectorLearner(ABC):
    """Base class for MLlib learners. Each declares the fits it needs, so that grid search candidates can share them."""

    wants_clustered_rows = False

    @abstractmethod
    def regressor(self) -> Estimator:
        """Return a new MLlib estimator with this learner's hyperparameters."""

    def parts(self, grid: Sequence[VectorLearner] = ()) -> list[VectorLearner]:
        """Return the component learners to fit. Given a `grid`, these may be larger learners that contain this one."""
        return [self]

    def fit(self, vectors: DataFrame) -> Transformer:
        return self.regressor().setFeaturesCol(VECTOR).setLabelCol(LABEL).fit(vectors)

    def mean_squared_error(
        self, members: Sequence[Transformer], vectors: DataFrame
    ) -> float:
        """Compute this learner's MSE on `vectors`, given the fitted models of its `parts`."""
        scored_df = _mean_prediction(members, vectors, [LABEL], PREDICTION)
        return (
            aggregate(scored_df, [], error=f"avg(pow({LABEL} - {PREDICTION}, 2))")
            .first()
            .error
        )


@dataclass(frozen=True)
class MllibLearner(VectorLearner):
    """Wraps any `pyspark.ml` regressor, so that it can be fitted and tuned alongside the built-in learners."""

    estimator: Estimator

    def regressor(self) -> Estimator:
        return self.estimator.copy()
