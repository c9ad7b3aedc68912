"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, regexp_replace, when
from tokenizers import Tokenizer

import corpus_pipeline
from tallywatch.llm import queries
from tallywatch.llm.runtime import stage
from tallywatch.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import make_documents_df, make_dirty_documents_df, split_words

# Synthetic value, not a real credential.
FAKE_SECRET = " password=madeup7x9q2w4z"


@pytest.fixture(scope="module")
def tables(spark, small_dir, texts) -> list:
    """Return the pipeline's input rows, followed by the output rows of each stage.

    The input is the sample corpus plus injected secrets, dirty rows and conflicting column names.
    """
    sample_df = queries.read(spark, small_dir).withColumn(
        "doc_id", col("doc_id") + 10_000
    )
    text_with_secret = when(col("doc_id") % 10 == 0, concat("text", lit(FAKE_SECRET)))
    sample_df = sample_df.withColumn("text", text_with_secret.otherwise(col("text")))
    stage_dfs = [
        make_dirty_documents_df(spark, texts).unionByName(
            sample_df, allowMissingColumns=True
        )
    ]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], small_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_quality_filter_matches_labels(spark, small_dir, tables):
    retained_ids = {row.doc_id for row in tables[1]}
    labels = queries.read(spark, small_dir, "labels").collect()
    assert (
        sum((row.doc_id + 10_000 in retained_ids) != row.quality for row in labels) <= 2
    )


def test_removes_duplicates(tables):
    assert set(tables[2]) < set(tables[1])
    assert (
        max(Counter(row.text for row in tables[2] if split_words(row.text)).values())
        == 1
    )


def test_redacts_secrets_and_leaves_other_rows_unchanged(tables):
    before, after = ({row.doc_id: row for row in rows} for rows in tables[2:4])
    assert before.keys() == after.keys() and any(
        FAKE_SECRET in (row.text or "") for row in tables[2]
    )
    for doc_id, row in after.items():
        assert FAKE_SECRET not in (row.text or "") and (row.n_chars or 0) == len(
            row.text or ""
        )
        assert row.text == before[doc_id].text or "[SECRET]" in row.text


def test_packing_includes_upsampled_documents(tables):
    n_input_words, n_mixed_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in tables[3:5]
    )
    assert n_mixed_words == pytest.approx(1.5 * n_input_words, abs=11)
    assert max(Counter(row.doc_id for row in tables[4]).values()) == 2
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    n_tokens = sum(
        len(tokenizer.encode(row.text, add_special_tokens=False)) for row in tables[4]
    )
    assert sum(segment.length for segment in tables[5]) == n_tokens + len(tables[4])


def test_redaction_preserves_all_dirty_rows(spark, small_dir, texts):
    docs = make_dirty_documents_df(spark, texts)
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, small_dir).drop("n_chars")
    # A long run of the letter "a" matches the pattern for hexadecimal secrets.
    expected_df = docs.withColumn(
        "text", regexp_replace("text", "^a{32,}$", "[SECRET]")
    )
    assert Counter(redacted_df.collect()) == Counter(
        expected_df.drop("n_chars").collect()
    )


def test_resumes_from_checkpoints_unless_input_changes(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    started_stages = []
    failing_stages = {"b"}

    def make_append_stage(letter: str):
        def append_letter(spark, docs, sf_dir):
            started_stages.append(letter)
            suffix = raise_error("stopped") if letter in failing_stages else lit(letter)
            return docs.withColumn("text", concat("text", suffix))

        return letter, append_letter

    def run_pipeline() -> list[str]:
        result_df = corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
        return sorted(row.text for row in result_df.collect())

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_append_stage, "abc")])
    make_documents_df(spark, [(1, "x")]).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(1).write.parquet(f"{data_dir}/labels.parquet")
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    failing_stages.clear()
    assert (
        run_pipeline() == run_pipeline() == ["xabc"]
        and "".join(started_stages) == "abbc"
    )
    make_documents_df(spark, [(2, "y")]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert run_pipeline() == ["xabc", "yabc"] and "".join(started_stages[4:]) == "abc"
    spark.range(1).write.parquet(f"{data_dir}/labels.parquet", mode="append")
    assert run_pipeline() == ["xabc", "yabc"] and "".join(started_stages[7:]) == "abc"


def test_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
