"""Model persistence: a classifier is one table row with its features, trees and threshold."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise import rules, schemas
from lanewise.errors import InvalidInputError, MissingInputError
from lanewise.model import kernel
from lanewise.sources import files
from lanewise.sources.tables import read_table
from lanewise.sources.versioned import VersionedTable

# Pickle by value so executors need only NumPy and Arrow, not an installation of this package.
cloudpickle.register_pickle_by_value(kernel)

MODEL_CHUNK_SIZE = 50


@dataclass(frozen=True)
class Feature:
    name: str
    categorical: bool
    train_median: float | None = None

    @property
    def stand_in(self) -> str | float:
        """The default value used for scoring when the input column is missing."""
        return rules.UNKNOWN if self.categorical else self.train_median or 0.0


@dataclass(frozen=True)
class TreeModel:
    """A boosted-tree model whose `nodes` follow `schemas.MODEL_NODE`.

    A split sends a number strictly below its `cut`, or a category in its `levels`, to `yes_node`,
    and everything else to `no_node`. That includes missing numbers, unless `fills_gaps` is set to
    impute them with training medians. If the model has a `levels` table, a category is encoded as
    its score in that table, or 0 if it has none, and is split like a number. Only that table grows
    with the data.
    """

    base_margin: float
    features: tuple[Feature, ...]
    nodes: list[dict] = field(repr=False)
    threshold: float = rules.DEFAULT_THRESHOLD
    model_id: int = 0
    fills_gaps: bool = False
    levels: DataFrame | None = field(default=None, repr=False, compare=False)
    metrics: dict[str, float | None] = field(default_factory=dict, repr=False)

    @classmethod
    def from_record(cls, spark: SparkSession, record: dict) -> "TreeModel":
        for key in ("nodes", "features", "base_margin"):
            if record[key] is None:
                raise InvalidInputError(
                    f"Model {record['model_id']} was saved without its {key}"
                )
        threshold = record["threshold"]
        levels_path = record.get("levels_path")
        return cls(
            base_margin=record["base_margin"],
            features=tuple(Feature(**feature) for feature in record["features"]),
            nodes=record["nodes"],
            threshold=rules.DEFAULT_THRESHOLD if threshold is None else threshold,
            model_id=record["model_id"],
            fills_gaps=bool(record.get("fills_gaps")),
            levels=(
                read_table(spark, levels_path, schemas.MODEL_LEVELS)
                if levels_path
                else None
            ),
            metrics=dict(record.get("metrics") or ()),
        )

    def first_trees(self, count: int) -> "TreeModel":
        """Return a copy of the model truncated to its first `count` trees."""
        return replace(
            self, nodes=[node for node in self.nodes if node["tree"] < count]
        )

    def to_frame(
        self, spark: SparkSession, levels_path: str | None = None
    ) -> DataFrame:
        features = [vars(feature) for feature in self.features]
        record = {**vars(self), "features": features, "levels_path": levels_path}
        table = pa.Table.from_pylist([record], to_arrow_schema(schemas.SAVED_MODELS))
        return spark.createDataFrame(table, schemas.SAVED_MODELS)

    def ensemble(self) -> kernel.Ensemble:
        """Build the ensemble that executors evaluate. Only features used in splits are inputs."""
        feature_indices = {
            feature.name: index for index, feature in enumerate(self.features)
        }
        nodes_by_tree = defaultdict(dict)
        levels = defaultdict(set)
        for node in self.nodes:
            nodes_by_tree[node["tree"]][node["node"]] = node
            if node["levels"] is not None:
                levels[node["feature"]].update(node["levels"])
        known_levels = {name: sorted(values) for name, values in levels.items()}
        used_features = sorted({node["feature"] for node in self.nodes} - {None})
        inputs = {
            feature_indices[name]: (
                f"_model_{self.model_id}_{feature_indices[name]}",
                known_levels.get(name),
            )
            for name in used_features
        }
        trees = [
            _build_tree(nodes_by_tree[tree], feature_indices, known_levels)
            for tree in sorted(nodes_by_tree)
        ]
        return kernel.Ensemble(self.base_margin, trees, inputs, len(self.features))


def get_latest_model(saved_models: DataFrame) -> TreeModel:
    """Return the active model, which is the one with the highest `model_id`."""
    records = saved_models.orderBy(F.desc("model_id")).limit(1).toArrow().to_pylist()
    if not records:
        raise MissingInputError("No model has been saved")
    return TreeModel.from_record(saved_models.sparkSession, records[0])


def iter_model_chunks(
    saved_models: DataFrame, chunk_size: int = MODEL_CHUNK_SIZE
) -> Iterator[list[TreeModel]]:
    """Yield all saved models, `chunk_size` at a time, because each chunk is sent to every task."""
    if saved_models.isEmpty():
        raise MissingInputError("No model has been saved")
    remaining = saved_models
    while (
        records := remaining.orderBy("model_id").limit(chunk_size).toArrow().to_pylist()
    ):
        yield [
            TreeModel.from_record(saved_models.sparkSession, record)
            for record in records
        ]
        remaining = saved_models.where(F.col("model_id") > records[-1]["model_id"])


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load the active model, resolving its levels relative to `path` in case the table moved."""
    levels_path = F.concat(
        F.lit(_levels_path(path, "")), F.col("model_id").cast("string")
    )
    resolved_path = F.when(F.col("levels_path").isNotNull(), levels_path)
    saved_models = read_table(spark, path, schemas.SAVED_MODELS)
    return get_latest_model(saved_models.withColumn("levels_path", resolved_path))


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Append the model to the table at `path` under the next id, making it the active model."""
    table = VersionedTable(spark, path, schemas.SAVED_MODELS)
    model = replace(model, model_id=table.version() + 1)
    levels_path = None
    if model.levels is not None:
        levels_path = _levels_path(path, str(model.model_id))
        VersionedTable(spark, levels_path, schemas.MODEL_LEVELS).replace(model.levels)
    table.append(model.to_frame(spark, levels_path))


def _levels_path(path: str, model_id: str) -> str:
    return files.join(path, "_levels", model_id)


def _build_tree(
    nodes: dict[int, dict],
    feature_indices: dict[str, int],
    known_levels: dict[str, list[str]],
) -> tuple[kernel.Node, np.ndarray]:
    """Build one tree, and return its root and its leaf values ordered by leaf index."""
    leaf_values = []
    index_type = np.min_scalar_type(-len(nodes)).type

    def build_node(node: dict) -> kernel.Node:
        if node["feature"] is None:
            leaf_values.append(node["leaf"])
            leaf_index = index_type(len(leaf_values) - 1)
            return kernel.Node(node["cover"], value=node["leaf"], number=leaf_index)
        rule = node["cut"]
        if node["levels"] is not None:
            yes_levels = set(node["levels"])
            rule = np.array(
                [
                    *(level in yes_levels for level in known_levels[node["feature"]]),
                    False,
                ]
            )
        yes = build_node(nodes[node["yes_node"]])
        no = build_node(nodes[node["no_node"]])
        feature = feature_indices[node["feature"]]
        return kernel.Node(node["cover"], feature=feature, rule=rule, yes=yes, no=no)

    return build_node(nodes[0]), np.array(leaf_values)
