"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job write its output to scratch space. To persist the output, call the job in
`lanewise.plans` or use the CLI.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.queries import enrichment, evaluation, reports, scenarios, scoring, stores

Query = Callable[[SparkSession, str], DataFrame]
