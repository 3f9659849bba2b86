"""Streaming assessment of what-if delivery scenarios submitted by planners."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from lanewise import schemas
from lanewise.model.assessment import assess
from lanewise.model.trees import TreeModel
from lanewise.operators import scenarios
from lanewise.operators.joins import anti_join
from lanewise.session import run_concurrently
from lanewise.sources.scratch import materialize
from lanewise.sources.tables import Tables
from lanewise.streaming.job import StreamingJob


class AssessScenarios(StreamingJob):
    """Appends one assessment or one `rejected` row per request, ignoring duplicate requests.

    Duplicates can arrive arbitrarily late, so requests are deduplicated against both output tables.
    Streaming state would grow without bound and shuffle all duplicates of a request to one task.
    """

    schema = schemas.DELIVERY_SCENARIOS
    result_name = "assessments"

    def __init__(self, tables: Tables, output: str, model: TreeModel):
        super().__init__(tables, output)
        self.model = model
        self.rejected = self.table("rejected")
        self.geography = scenarios.learn_geography(tables)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        validated_df = materialize(scenarios.validate(batch_df), "validated-scenarios")
        if existing_tables := [
            table for table in (self.result, self.rejected) if table.exists()
        ]:
            processed_ids_df = reduce(
                DataFrame.union,
                (t.read().select("scenario_id") for t in existing_tables),
            )
            validated_df = anti_join(validated_df, processed_ids_df, ["scenario_id"])
        prepared = scenarios.Scenarios(validated_df, self.geography, self.tables)
        writes = [
            partial(self.result.append, assess(prepared.features, self.model), tag),
            partial(self.rejected.append, prepared.rejected, tag),
        ]
        run_concurrently(self.tables.spark, writes)
