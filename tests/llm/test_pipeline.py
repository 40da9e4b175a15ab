import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feelift.llm import queries
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, reference_token_ids


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, sample_documents):
    texts = dict(sample_documents)
    packed_rows = corpus_pipeline.run(spark, sample_dir).collect()
    output_ids = {row.doc_id for row in packed_rows}
    labels = dict(
        queries.read_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    components = {
        row.doc_id: row.component_id
        for row in queries.near_duplicate_groups(spark, sample_dir).collect()
    }
    low_quality_ids = {doc_id for doc_id, quality in labels.items() if quality == 0}
    clean_ids = (
        {doc_id for doc_id in labels if components[doc_id] == doc_id}
        - low_quality_ids
        - contaminated_ids
    )

    assert not output_ids & contaminated_ids and len(
        {components[doc_id] for doc_id in output_ids}
    ) == len(output_ids)
    assert len(output_ids & low_quality_ids) <= 0.05 * len(low_quality_ids) and len(
        output_ids & clean_ids
    ) >= 0.99 * len(clean_ids)
    token_ids = np.frombuffer(
        b"".join(row.token_ids for row in sorted(packed_rows)), "<u2"
    )
    assert token_ids.tolist() == [
        token
        for doc_id in sorted(output_ids)
        for token in reference_token_ids(texts[doc_id])
    ]


def test_resume_reruns_only_missing_or_stale_stages(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    executed_stages, failing_stages = [], set()

    def make_limit_stage(name: str, num_rows: int):
        def step(spark, docs, sf_dir):
            executed_stages.append(name)
            return (
                docs.filter("raise_error('lost') IS NULL")
                if name in failing_stages
                else docs.limit(num_rows)
            )

        return name, step

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_limit_stage("first", 5), make_limit_stage("second", 3)],
    )
    # In the second iteration, the failed run leaves a completed second stage built from stale first-stage output.
    for _ in range(2):
        failing_stages.add("second")
        with pytest.raises(Exception, match="lost"):
            corpus_pipeline.main([sample_dir, str(tmp_path)])
        failing_stages.clear()
        for _ in range(2):
            corpus_pipeline.main([sample_dir, str(tmp_path), "--resume"])
    assert executed_stages == ["first", "second", "second"] * 2
    assert capsys.readouterr().out.endswith("first: 5 rows\nsecond: 3 rows\n")


def test_resume_detects_changed_benchmark_or_threshold(
    spark, sample_dir, tmp_path, monkeypatch
):
    def resume_and_count_outputs() -> int:
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume=True)
        return len(list((tmp_path / "out" / "first").iterdir()))

    for name in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", lambda spark, docs, _: docs.limit(1))]
    )
    assert [resume_and_count_outputs(), resume_and_count_outputs()] == [1, 1]
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet")[:5],
        tmp_path / "benchmark.parquet",
    )
    assert resume_and_count_outputs() == 2
    monkeypatch.setattr(queries, "QUALITY_THRESHOLD", 0.9)
    assert resume_and_count_outputs() == 3


def test_outputs_are_plain_parquet_and_not_overwritten_by_later_runs(
    spark, sample_dir, tmp_path, monkeypatch
):
    for num_rows in (5, 3):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", lambda spark, docs, _, num_rows=num_rows: docs.limit(num_rows))],
        )
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert [
        spark.read.parquet(str(output_dir)).count()
        for output_dir in sorted((tmp_path / "first").iterdir())
    ] == [5, 3]


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, sample_dir, name, step
):
    high_quality = queries.read_table(spark, sample_dir, "labels").filter("quality = 1")
    high_quality = (
        queries.read_table(spark, sample_dir, "documents")
        .join(high_quality, "doc_id")
        .orderBy("doc_id")
        .first()
        .text
    )
    long_text = f"{high_quality}\n" * (1_000_000 // len(high_quality))
    extra_columns = (
        "score",
        "fingerprint",
        "row",
        "spans",
        "length",
        "offset",
        "group",
        "filter_word",
    )
    input_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (1, long_text), (1, long_text)],
        extra=extra_columns,
    )
    result_df = step(spark, input_df, sample_dir)
    output_ids = [
        row.doc_id for row in result_df.collect() if not getattr(row, "piece", 0)
    ]
    assert output_ids.count(1) == (
        1 if step is corpus_pipeline.remove_near_duplicates else 2
    )
    assert step is corpus_pipeline.pack_sequences or result_df.dtypes == input_df.dtypes
    assert (9001 in output_ids) == (step is not corpus_pipeline.filter_by_quality)
    assert step(spark, input_df.limit(0), sample_dir).collect() == []
