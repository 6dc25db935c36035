"""Tests for the corpus job CLI."""

from tests.llm.samples import documents, collect_sorted_tuples
from tonelake.llm.__main__ import main


def test_job_writes_full_result_to_output_path(spark, tmp_path):
    documents(spark, [(1, "two words")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "result")
    main(["bpe_round_trip", "--data", str(tmp_path), "--output", output_path])
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "doc_id", "n_tokens"
    ) == [(1, 2)]
