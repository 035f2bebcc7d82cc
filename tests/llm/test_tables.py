import pytest
from pyspark.sql.functions import input_file_name

from spokehouse.llm.tables import read_documents
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

ROWS = [
    (number, generate_text(number, 20)) for number in range(500)
] + make_edge_case_documents()


@pytest.fixture
def eight_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)


def test_single_row_group_is_repartitioned_across_all_cores(
    spark, eight_cores, tmp_path
):
    docs_df = documents(spark, ROWS)
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = read_documents(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(docs_df)
    assert result_df.select(input_file_name()).distinct().count() == 8


@pytest.mark.parametrize("rows", [ROWS, []])
def test_well_partitioned_or_empty_table_is_read_in_place(
    spark, eight_cores, tmp_path, rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    documents(session, rows).repartition(8).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = read_documents(session, str(tmp_path))
    assert result_df.count() == len(rows)
    assert all("/documents.parquet/" in path for path in result_df.inputFiles())
