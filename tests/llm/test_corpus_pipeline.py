"""End-to-end tests for the pipeline stages on a corpus with injected synthetic documents."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from glidepath.llm.queries import read_table
from glidepath.operators.rows import create_literal_df
from glidepath.storage.scratch import materialise


def test_each_stage_processes_previous_stage_output(spark, captures, folder, plain_ids):
    corpus_df = read_table(spark, str(captures / "sf0.001"), "documents")
    prose_df = corpus_df.where("lang = 'en' AND text RLIKE '^[A-Za-z,. \n]+$'")
    base_doc = prose_df.orderBy(
        F.desc(F.size(F.array_distinct(F.split("text", " "))))
    ).first()
    # The email address is fictitious.
    pii_text = " ".join(reversed(base_doc.text.split())) + " someone@mail.example.com"
    injected = {
        1000: None,
        1001: "12345",
        1002: base_doc.text,
        1003: base_doc.text + " the end",
        1004: pii_text,
    }
    injected_df = create_literal_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in injected.items()],
        corpus_df.schema.toDDL(),
    )
    corpus_df.union(injected_df).write.parquet(folder.below("documents.parquet"))

    docs_df, stage_outputs = read_table(spark, folder.path, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, folder.path))
        assert docs_df.dtypes == corpus_df.dtypes
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    identified, deduplicated, pseudonymised = stage_outputs
    assert (
        injected.keys() & identified.keys() == {1002, 1003, 1004}
        and len(identified) >= corpus_df.count()
    )
    assert identified[1004].lang == "en"
    assert (
        injected.keys() & deduplicated.keys() == {1004}
        and deduplicated.keys() == pseudonymised.keys()
    )
    assert "someone" not in pseudonymised[1004].text and pseudonymised[
        1004
    ].n_chars == len(pii_text)

    packed_ids = {doc_id: [] for doc_id in pseudonymised}
    for piece in corpus_pipeline.run(spark, folder.path).orderBy("start").collect():
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u2").tolist()
    assert packed_ids == {
        doc_id: [*plain_ids(row.text), 0] for doc_id, row in pseudonymised.items()
    }


def test_empty_corpus_produces_no_pieces(spark, data_dir, folder):
    read_table(spark, data_dir, "documents").limit(0).write.parquet(
        folder.below("documents.parquet")
    )
    assert corpus_pipeline.run(spark, folder.path).collect() == []
