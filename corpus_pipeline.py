"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import tables
from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.layout import store
from lanewise.llm.line_dedup import drop_duplicate_lines
from lanewise.llm.near_dedup import drop_near_duplicates
from lanewise.llm.packing import pack_documents
from lanewise.llm.toxicity import drop_toxic, is_held_out


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(
        docs, tables.read_labels(spark, sf_dir).filter(~is_held_out(F.col("doc_id")))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    metadata = F.struct("*").dropFields("text").alias("others")
    deduped_df = drop_duplicate_lines(docs.select("doc_id", "text", metadata))
    filtered_df = deduped_df.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    new_char_count = F.when(F.size("removed_lines") > 0, F.length("text"))
    updated_metadata = F.col("others").withField(
        "n_chars", F.coalesce(new_char_count, "others.n_chars")
    )
    return filtered_df.select("text", F.inline(F.array(updated_metadata))).select(
        *docs.columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return segments with token IDs and a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
