"""End-to-end pipeline tests on a corpus that exercises every stage. The secret token is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, sort_rows, generate_text, collect_sorted_tuples
from tonelake.llm.bpe import BytePairCodec, decode_documents
from tonelake.llm.corpus import read_tokenizer
from tonelake.llm.jobs import BYTE_TOKENIZER

QUESTION = generate_text(77, 25)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def read_decoded_result(spark, data_dir) -> list[tuple]:
    codec = BytePairCodec(read_tokenizer(spark, BYTE_TOKENIZER))
    encoded_df = corpus_pipeline.run(spark, str(data_dir))
    return collect_sorted_tuples(
        decode_documents(encoded_df.filter("is_lossless"), codec)
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_rows = [
        (n, generate_text(n, 3_000 if n == 0 else 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 4)
    ]
    clean_rows += [(None, generate_text(20, 80), None)]
    dirty_rows = [
        (30, None, "aa"),
        (31, "123 456", None),
        (32, "漢字 かな", None),
        (33, clean_rows[0][1] + " ka", "aa"),
        clean_rows[1],
        (34, f"{generate_text(34, 80)} {QUESTION.upper()}", "aa"),
        (35, f"{generate_text(35, 80)} token=0123456789abcdef", "aa"),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        str(folder / "documents.parquet")
    )
    assert read_decoded_result(spark, folder) == sort_rows(
        [
            *(row[:2] for row in clean_rows),
            (35, f"{generate_text(35, 80)} token=[SECRET]"),
        ]
    )


def test_stages_preserve_schema_of_empty_corpus(spark, folder):
    empty_df = documents(spark, [])
    *cleaning_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, transform in cleaning_stages:
        result_df = transform(spark, empty_df, str(folder))
        assert result_df.dtypes == empty_df.dtypes and result_df.isEmpty()
    assert final_stage(spark, empty_df, str(folder)).isEmpty()


def test_invalid_utf8_is_read_as_replacement_character(spark, folder):
    invalid_text = F.concat(F.col("text").cast("binary"), F.lit(b"\xff ka")).cast(
        "string"
    )
    docs = documents(spark, [(1, generate_text(1, 40), "aa")]).withColumn(
        "text", invalid_text
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    assert read_decoded_result(spark, folder) == [
        (1, generate_text(1, 40) + "\ufffd ka")
    ]
