"""Pipeline stage tests on a synthetic corpus with known cases. A nonsense word marks toxic text."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanewise.llm import tables
from lanewise.llm.layout import store
from tests.llm.corpus import EDGE_CASE_TEXTS, sample_words

TOXIC_DOC_IDS = set(range(0, 200, 5))
COPY, REWRAPPED, CONTAMINATED, PARTLY_REPEATED = range(200, 204)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        " ".join(sample_words(rng, 80) + ["blorf"] * 2 * (n in TOXIC_DOC_IDS))
        for n in range(200)
    ]
    question = " ".join(sample_words(rng, 20))
    rewrapped = (
        " ".join(texts[2].split()[:40])
        + "\n"
        + " ".join(texts[2].split()[40:])
        + " more"
    )
    texts += [
        texts[1],
        rewrapped,
        f"They ask: {question}",
        f"New words é\n{texts[3]}",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_table = {
        "documents": [
            dict(
                doc_id=n,
                text=text,
                lang=text and "en",
                source="s",
                n_chars=len(text or ""),
            )
            for n, text in enumerate(texts)
        ],
        "benchmark": [{"item_id": 0, "text": question}],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    toxic_labels = pa.array([int(n in TOXIC_DOC_IDS) for n in range(150)], pa.int32())
    pq.write_table(
        pa.table({"doc_id": range(150), "toxic": toxic_labels}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, folder):
    docs_df = tables.read_documents(spark, folder)
    conflicting_cols = ("score", "others", "removed_lines", "kept", "overlap", "row")
    docs_df = docs_df.union(docs_df.filter("doc_id = 7")).withColumns(
        {name: F.lit(1) for name in conflicting_cols}
    )
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in input_df.join(docs_df, "doc_id", "left_anti").collect()
            }
        )
    assert removed_ids == [TOXIC_DOC_IDS, {COPY}, {REWRAPPED}, {CONTAMINATED}]
    deduplicated_doc = docs_df.filter(F.col("doc_id") == PARTLY_REPEATED).first()
    assert (deduplicated_doc.text, deduplicated_doc.n_chars) == ("New words é", 11)

    packed_df = corpus_pipeline.run(spark, folder).filter("start = 0").select("doc_id")
    assert sorted(packed_df.collect()) == sorted(docs_df.select("doc_id").collect())


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = tables.read_documents(spark, folder).limit(0)
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
