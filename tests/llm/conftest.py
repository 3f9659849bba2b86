import pytest

from tests.comparison import settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
