"""Helpers for collecting a code block's stage metrics from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list[Counter]]:
    """Yield a list of per-stage metrics that is populated when the block exits.

    Each entry holds the stage's `read_rows`, `shuffled_rows` and `shuffled_bytes`.
    """
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    stages = []
    metrics_by_stage = {}
    yield stages
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and line.endswith(
                b"\n"
            ):
                event = json.loads(line)
                if metrics := event.get("Task Metrics"):
                    metrics_by_stage.setdefault(event["Stage ID"], Counter()).update(
                        read_rows=metrics["Input Metrics"]["Records Read"],
                        shuffled_rows=metrics["Shuffle Write Metrics"][
                            "Shuffle Records Written"
                        ],
                        shuffled_bytes=metrics["Shuffle Write Metrics"][
                            "Shuffle Bytes Written"
                        ],
                    )
    assert metrics_by_stage, "The event log shows no task"
    stages += metrics_by_stage.values()


def sum_stage_metric(stages: list[Counter], metric: str) -> int:
    return sum(stage[metric] for stage in stages)
