"""Embed large lists as literals in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array that constant-folds to one literal; `lit` creates an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
