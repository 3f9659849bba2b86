"""Scoring rows with saved models.

Trees are evaluated on Arrow batches within each partition, without a shuffle. As a SQL expression,
a model with thousands of splits would far exceed the JVM's compilation limits.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lanewise.functions.literals import constant_array
from lanewise.functions.numbers import flag, nan_to_null, sigmoid
from lanewise.model.kernel import Ensemble, coalesce_batches
from lanewise.model.trees import Feature, TreeModel
from lanewise.operators.vocabulary import with_level_values
from lanewise.schemas import select_feature_names

_FEATURE_ENTRY_TYPE = (
    "struct<model_id: long, feature_index: int, feature: string, stand_in: boolean, "
    "text: string, number: double, text_at: int, number_at: int>"
)


def score(df: DataFrame, model: TreeModel, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols` with `margin` (log-odds), `probability` and the `predicted` class.

    The first column of `df` should be the row id, which is used to salt skewed categorical levels.
    """
    probability = sigmoid(F.col("margin"))
    return _with_margins(df, {"margin": model}, keep_cols).withColumns(
        {"probability": probability, "predicted": flag(probability >= model.threshold)}
    )


def score_with_models(
    df: DataFrame, models: Sequence[TreeModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Score the rows with all models in a single pass.

    Return `keep_cols`, `model_id`, `threshold` and `probability` for each row and model.
    """
    models_by_col = {f"margin_{index}": model for index, model in enumerate(models)}
    scores = [
        F.struct(
            F.lit(model.model_id).cast("long").alias("model_id"),
            F.lit(model.threshold).alias("threshold"),
            sigmoid(F.col(margin_col)).alias("probability"),
        )
        for margin_col, model in models_by_col.items()
    ]
    return _with_margins(df, models_by_col, keep_cols).select(
        *keep_cols, F.inline(F.array(*scores))
    )


def align_features(df: DataFrame, models: Sequence[TreeModel], key: str) -> DataFrame:
    """Unpivot each row to one row per model and feature, using defaults for missing columns."""
    available = select_feature_names(df.columns)
    selected = {
        (f.name, f.categorical)
        for m in models
        for f in m.features
        if f.name in available
    }
    text_cols = sorted(name for name, categorical in selected if categorical)
    numeric_cols = sorted(name for name, categorical in selected if not categorical)

    def build_entry(model: TreeModel, index: int, feature: Feature) -> dict:
        kind, names = (
            ("text", text_cols) if feature.categorical else ("number", numeric_cols)
        )
        id_fields = {
            "model_id": model.model_id,
            "feature_index": index,
            "feature": feature.name,
        }
        if feature.name in available:
            return {
                **id_fields,
                f"{kind}_at": names.index(feature.name),
                "stand_in": False,
            }
        return {**id_fields, kind: feature.stand_in, "stand_in": True}

    entries = [
        build_entry(m, index, f) for m in models for index, f in enumerate(m.features)
    ]
    values = df.select(
        key,
        F.array(*(F.col(name).cast("string") for name in text_cols)).alias("texts"),
        F.array(*(F.col(name).try_cast("double") for name in numeric_cols)).alias(
            "numbers"
        ),
    )
    exploded = values.select(
        "*", F.inline(constant_array(entries, _FEATURE_ENTRY_TYPE))
    )
    return exploded.selectExpr(
        "model_id",
        key,
        "feature_index",
        "feature",
        "coalesce(text, texts[text_at]) AS text_value",
        "coalesce(number, numbers[number_at]) AS number_value",
        "stand_in",
    )


def with_model_inputs(
    df: DataFrame, model: TreeModel, ensemble: Ensemble
) -> tuple[DataFrame, list[str]]:
    """Add the ensemble's input columns, and return the DataFrame and those columns' names."""
    available = select_feature_names(df.columns)
    inputs = {
        column: model.features[index] for index, (column, _) in ensemble.inputs.items()
    }
    values = {
        column: _feature_value(model, f, available) for column, f in inputs.items()
    }
    prepared = df.withColumns(values)
    if model.levels is not None:
        text_cols = {f.name: column for column, f in inputs.items() if f.categorical}
        level_score = F.coalesce("score", F.lit(0.0))
        prepared = with_level_values(
            prepared, model.levels, level_score, text_cols, df.columns[0]
        )
    return prepared, list(inputs)


def map_batches(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[str],
    output_fields: Sequence[StructField],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    min_rows: int = 0,
) -> DataFrame:
    """Return `keep_cols` and the `output_fields` that `compute` derives from `input_cols`."""
    schema = StructType([*(df.schema[name] for name in keep_cols), *output_fields])
    names, keep_count = schema.names, len(keep_cols)

    def append_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, min_rows):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:keep_count], *compute(batch)], names
            )

    return df.select(*keep_cols, *input_cols).mapInArrow(append_outputs, schema)


def _with_margins(
    df: DataFrame, models: dict[str, TreeModel], keep_cols: Sequence[str]
) -> DataFrame:
    ensembles, input_cols = [], []
    for model in models.values():
        ensembles.append(model.ensemble())
        df, model_cols = with_model_inputs(df, model, ensembles[-1])
        input_cols += model_cols

    def compute_margins(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(ensemble.margins(batch)) for ensemble in ensembles]

    output_fields = [StructField(name, DoubleType()) for name in models]
    return map_batches(df, keep_cols, input_cols, output_fields, compute_margins)


def _feature_value(
    model: TreeModel, feature: Feature, available: Sequence[str]
) -> Column:
    if feature.name not in available:
        return F.lit(feature.stand_in)
    value = F.expr(
        f"try_cast({feature.name} AS {'string' if feature.categorical else 'double'})"
    )
    if model.fills_gaps:
        value_or_null = value if feature.categorical else nan_to_null(value)
        return F.coalesce(value_or_null, F.lit(feature.stand_in))
    return value
