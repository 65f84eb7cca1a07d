"""End-to-end pipeline tests on a synthetic corpus with known defects. All credentials are fake."""

import base64

import pytest

import corpus_pipeline
from jobsift.sources.scratch import stage_to_parquet
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import write_dataset, junk, prose

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, row string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    encoded_secret = base64.b64encode(b"password=made-up-value").decode()
    clean = {n: prose(n, 100 + n) for n in range(60)} | {60: prose(60, 9_000)}
    with_secrets = {100: f"{prose(100, 150)} token = madeup123 and {encoded_secret}"}
    duplicates = {200: clean[0], 201: f"{clean[1]} Extra."}
    # These are well-formed, so only the labels identify them as unwanted.
    french = {300 + n: prose(n, 150, "fr") for n in range(20)}
    malformed = {400 + n: junk(n, 120) for n in range(8)} | {410: None, 411: ""}
    texts = clean | with_secrets | duplicates | french | malformed
    rows = [(n, text, None, len(text or ""), "extra") for n, text in texts.items()]
    docs_df = spark.createDataFrame(rows + rows[:1], DOCUMENTS_SCHEMA)
    labels_df = spark.createDataFrame(
        [(n, int(n < 300)) for n in texts if n % 2], LABELS_SCHEMA
    )
    data_dir = write_dataset(tmp_path, documents=docs_df, labels=labels_df)

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_to_parquet(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    ids_by_stage = [
        {row[0] for row in to_sorted_tuples(df.select("doc_id"))} for df in results
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{*malformed}, {*french}, {*duplicates}, set(), set()]
    redacted = f"{prose(100, 150)} [REDACTED] and [REDACTED]"
    assert to_sorted_tuples(results[4]) == [
        *rows[:61],
        (100, redacted, None, len(redacted), "extra"),
    ]


@pytest.mark.parametrize("position", range(5))
def test_stage_handles_empty_input_and_nulls(spark, tmp_path, position):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    data_dir = write_dataset(
        tmp_path, documents=empty_df, labels=spark.createDataFrame([], LABELS_SCHEMA)
    )
    nulls_df = spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS_SCHEMA)
    stage_name, stage = corpus_pipeline.STAGES[position]
    assert stage(spark, empty_df, data_dir).collect() == []
    assert len(stage(spark, nulls_df, data_dir).collect()) == (
        stage_name != "quality_rules"
    )
