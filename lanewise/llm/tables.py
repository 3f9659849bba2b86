"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.operators.layout import repartition_if_small
from lanewise.sources import files
from lanewise.sources.tables import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_parquet(spark, data_dir, "documents", DOCUMENTS_SCHEMA), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_parquet(spark, data_dir, "pages", PAGES_SCHEMA), "page_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_parquet(spark, data_dir, "labels", LABELS_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_parquet(spark, data_dir, "benchmark", BENCHMARK_SCHEMA)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_parquet(spark, data_dir, "embeddings", EMBEDDINGS_SCHEMA)


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return read_table(
        spark, files.join(data_dir, f"{name}.parquet"), StructType.fromDDL(schema)
    )
