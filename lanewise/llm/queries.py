"""Table-level queries for the corpus operators, each called as `query(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import tables
from lanewise.llm.decontamination import is_contaminated, with_benchmark_overlap
from lanewise.llm.hamming_search import find_nearest_neighbours, binary_quantize
from lanewise.llm.line_dedup import drop_duplicate_lines
from lanewise.llm.main_text import fit_block_weights, with_main_text
from lanewise.llm.near_dedup import SimilaritySettings, find_near_duplicate_groups
from lanewise.llm.packing import pack_documents
from lanewise.llm.pii import detect_pii
from lanewise.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity_model,
    is_held_out,
    classify_toxicity,
)
from lanewise.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    learn_templates,
    seed_label,
    with_url_verdict,
)
from lanewise.llm.warc import read_archives, write_archives
from lanewise.sources.scratch import scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the held-out third of labels from training.

    `predicted` uses a fixed threshold of 0.7; `rejected` uses the per-language `threshold`.
    """
    documents = tables.read_documents(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    train_labels = tables.read_labels(spark, data_dir).filter(~held_out)
    classified = classify_toxicity(
        documents, train_labels, fit_toxicity_model(documents, train_labels)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return classified.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, dropping lines with at least 80% word similarity to an earlier one."""
    deduplicated = drop_duplicate_lines(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.col("n_lines").cast("long"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.concat_ws(",", F.col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicate_groups(
        tables.read_documents(spark, data_dir), SimilaritySettings(shingle_words=4)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, stripping navigation, ads, comments and markup."""
    pages = tables.read_pages(spark, data_dir)
    extracted = with_main_text(pages, fit_block_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, base-span digest and all spans as `kind:start:end`."""
    detections = detect_pii(tables.read_documents(spark, data_dir))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by `URL_RULES`, falling back to templates labelled by rules and spam words."""
    pages = tables.read_pages(spark, data_dir).select("page_id", "url")
    templates = learn_templates(pages, seed_label(F.col("url"), URL_RULES))
    return with_url_verdict(pages, templates, URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    documents = tables.read_documents(spark, data_dir)
    benchmark = tables.read_benchmark(spark, data_dir)
    return with_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(tables.read_documents(spark, data_dir))
    checksummed = chunks.withColumn("token_ids", F.crc32("token_ids"))
    return checksummed.withColumnRenamed("token_ids", "ids_crc32")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage and read back the record metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(tables.read_pages(spark, data_dir), archive_dir)
    records = read_archives(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each `vec_id` divisible by 100, find the top 10 matches by sign-bit Hamming distance."""
    embeddings = tables.read_embeddings(spark, data_dir)
    n_bits = embeddings.agg(F.max(F.array_size("embedding"))).first()[0] or 1
    code = binary_quantize(F.col("embedding"), n_bits)
    corpus = embeddings.select(F.col("vec_id").alias("id"), code.alias("code"))
    return find_nearest_neighbours(
        corpus.filter(F.col("id") % 100 == 0), corpus, n_bits, k=10
    )
