import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from spokehouse.llm.pieces import decode
from spokehouse.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

# The credential is a fake test value.
SAMPLE_DOCUMENTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 200).replace("ba", "BA"),
    3: "too short",
    4: generate_text(4, 200).replace(" ", " | "),
    5: f"{generate_text(5, 100)} {generate_text(50, 20)}",
    6: f"{generate_text(6, 1000)} {generate_text(50, 20)}",
    7: f"{generate_text(7, 100)} password = Zq8vN2xw4T",
    8: None,
    9: generate_text(9, 40_000),
}
TRUSTED_DOCUMENTS = {doc_id: generate_text(doc_id, 2000) for doc_id in range(100, 140)}


def corpus(spark, rows):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(
            spark, list((SAMPLE_DOCUMENTS | TRUSTED_DOCUMENTS).items())
        ),
        "labels": spark.createDataFrame(
            [(doc_id, 1, 0) for doc_id in TRUSTED_DOCUMENTS],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(50, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    result_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", decode(col("token_ids"), PIECE_MODEL)
    )
    expected = {
        1: SAMPLE_DOCUMENTS[1],
        6: SAMPLE_DOCUMENTS[6],
        7: f"{generate_text(7, 100)} password = <SECRET>",
        9: SAMPLE_DOCUMENTS[9],
    }
    assert dict(result_df.collect()) == expected | TRUSTED_DOCUMENTS


def test_redaction_updates_n_chars(spark, folder):
    row = corpus_pipeline.redact(
        spark, corpus(spark, [(7, SAMPLE_DOCUMENTS[7])]), folder
    ).first()
    assert row.n_chars == len(row.text) != len(SAMPLE_DOCUMENTS[7])


EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [None, 9004, 9004, 9005, 9005],
    "simhash_near_dedup": [9001, None, 9004, 9005, 9005, 9006],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = corpus(spark, make_edge_case_documents())
    result_df = stage(spark, docs_df, folder)
    expected_ids = EXPECTED_EDGE_CASE_IDS.get(
        name, [doc_id for doc_id, _ in make_edge_case_documents()]
    )
    assert to_multiset(row.doc_id for row in result_df.collect()) == to_multiset(
        expected_ids
    )
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes
    assert stage(spark, corpus(spark, []), folder).collect() == []
