"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

import os
import random
import re
import zlib
from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rentlake.llm import jobs, jobs_sql
from rentlake.llm.__main__ import main
from rentlake.llm.pieces import decode_pieces
from rentlake.llm.token_shards import read_token_shards
from rentlake.operators.lineage import materialize
from rentlake.session import run_concurrently
from tests.llm.corpus import generate_text, table, tokenizer_file, with_clashing_columns
from tests.support import assert_same_table, recording_plans, rows_of
from tests.test_lost_executors import losing_executors

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NATIVE_JOBS = (jobs.mix_documents, jobs.pseudonymize_documents, jobs.deduplicate_lines)


@pytest.fixture(scope="module")
def data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def run_all(spark, data, selected_jobs):
    def run_job(job):
        return job, job(spark, data).toArrow()

    return dict(
        run_concurrently(spark, (partial(run_job, job) for job in selected_jobs))
    )


@pytest.fixture(scope="module")
def native_run(spark, data):
    with recording_plans(spark) as plans:
        results = run_all(spark, data, NATIVE_JOBS)
    return results, plans


@pytest.fixture(scope="module")
def results(spark, data, native_run):
    return native_run[0] | run_all(
        spark, data, [job for job in jobs.JOBS if job not in NATIVE_JOBS]
    )


@pytest.fixture(scope="module")
def with_documents(data, results):
    documents = pd.read_parquet(f"{data}/documents.parquet")
    return lambda job: documents.merge(
        results[job].to_pandas(), "outer", "doc_id", sort=True, validate="1:1"
    )


@pytest.mark.parametrize(
    "job", [jobs.group_documents, jobs.group_embeddings, jobs.deduplicate_lines]
)
def test_job_matches_reference_sql(data, results, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{data}/{name}.parquet'")
        assert_same_table(
            results[job],
            connection.sql(getattr(jobs_sql, job.__name__.upper())).to_arrow_table(),
        )


def test_native_jobs_use_no_python_operators_or_cross_joins(native_run):
    _, plans = native_run
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_quality_and_language_models_meet_holdout_accuracy(data, with_documents):
    scored = with_documents(jobs.score_documents).merge(
        pd.read_parquet(f"{data}/labels.parquet")
    )
    labelled = with_documents(jobs.label_languages)
    assert list(labelled.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labelled.doc_id
    ]
    assert (scored.predicted == scored.quality)[scored.held_out].mean() >= 0.9
    assert (labelled.lang_pred == labelled.lang)[labelled.held_out].mean() >= 0.95


def test_holdout_labels_do_not_leak_into_training(spark, data, results, tmp_path):
    corrupted_labels = {
        "documents": "IF(held_out, 'xx', lang) AS lang",
        "labels": "quality ^ int(held_out) AS quality",
    }
    for name, expr in corrupted_labels.items():
        df = jobs.read_table(spark, data, name).withColumn(
            "held_out", jobs.is_held_out()
        )
        df.selectExpr(f"* EXCEPT ({expr.split()[-1]}, held_out)", expr).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for job, result in run_all(
        spark, str(tmp_path), [jobs.score_documents, jobs.label_languages]
    ).items():
        np.testing.assert_allclose(
            *(output.sort_by("doc_id")["score"] for output in (result, results[job])),
            atol=1e-4,
        )


def test_mix_allocates_150_percent_of_input_word_count(with_documents):
    sources = with_documents(jobs.mix_documents).groupby("source")
    assert sources.target.first().sum() == pytest.approx(
        1.5 * sources["size"].sum().sum()
    )
    assert (
        (sources.taken.sum() - sources.target.first()).abs() <= sources["size"].max()
    ).all()


def test_embedding_search_reaches_90_percent_recall(data, results):
    vectors = np.stack(
        pd.read_parquet(f"{data}/embeddings.parquet").sort_values("vec_id").embedding
    ).astype(float)
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    expected = {
        (query, vec_id)
        for query in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    actual = results[jobs.search_embeddings].to_pandas()
    assert len(actual) == len(expected) and len(
        expected & set(zip(actual.query_id, actual.vec_id))
    ) >= 0.9 * len(expected)


def test_pseudonymization_replaces_pii_and_leaves_other_texts_unchanged(with_documents):
    pii_regex = re.compile(
        r"\S+@\S+\.com|\d{16}|\d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{18}|AKIA\w+",
        re.IGNORECASE,
    )
    for row in with_documents(jobs.pseudonymize_documents).itertuples():
        matches = pii_regex.findall(row.text_x)
        assert not any(value in row.text_y for value in matches) and (
            row.text_x != row.text_y
        ) == bool(matches)


def test_token_export_and_piece_encoding_preserve_full_texts(with_documents):
    exported = with_documents(jobs.export_tokens)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in exported.text
    ]
    assert list(exported.ids_crc32) == list(map(zlib.crc32, token_ids))
    assert list(exported.start + exported.n_tokens) == list(
        np.cumsum(list(map(len, token_ids)))
    )
    assert with_documents(jobs.encode_documents).round_trip.all()


def test_jobs_recover_from_shuffle_data_loss(spark, data, results):
    for job in (jobs.group_documents, jobs.mix_documents, jobs.export_tokens):
        with losing_executors(spark, every_seconds=1.5):
            assert_same_table(job(spark, data).toArrow(), results[job])


def test_cli_writes_job_output(spark, data, results, tmp_path):
    main(["encode_documents", data, f"{tmp_path}/ids"])
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/ids").toArrow(), results[jobs.encode_documents]
    )


def test_cli_passes_options_to_job(spark, data, tmp_path):
    main(
        [
            "export_tokens",
            data,
            f"{tmp_path}/report",
            "--folder",
            f"{tmp_path}/tokens",
            "--end-id",
            "7",
        ]
    )
    assert {
        row.ids[-1]
        for row in read_token_shards(spark, f"{tmp_path}/tokens", [1, 2]).collect()
    } == {7}


def test_cli_reads_secret_file_and_rejects_empty_secret(spark, data, tmp_path):
    command = [
        "pseudonymize_documents",
        data,
        f"{tmp_path}/private",
        "--secret-file",
        f"{tmp_path}/secret",
    ]
    (tmp_path / "secret").write_text("\n")
    with pytest.raises(SystemExit):
        main(command)
    (tmp_path / "secret").write_text("a made-up key\n")
    main(command)
    expected = jobs.pseudonymize_documents(spark, data, "a made-up key")
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/private").toArrow(), expected.toArrow()
    )


def test_pipeline_resumes_after_failure_and_cleans_up_intermediate_tables(
    spark, data, tmp_path, monkeypatch
):
    intermediate_paths = []
    failures = [OSError("A failure made up for the test.")]

    def filter_stage(spark, docs, sf_dir):
        filtered = materialize(docs.where("doc_id = 3"))
        intermediate_paths.append(Path(urlparse(filtered.inputFiles()[0]).path))
        assert intermediate_paths[-1].exists()
        return filtered

    def fail_once_stage(spark, docs, sf_dir):
        if failures:
            raise failures.pop()
        return docs.select("doc_id")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(OSError, match="made up"):
        corpus_pipeline.main([data, f"{tmp_path}/run"])
    assert rows_of(corpus_pipeline.run(spark, data, f"{tmp_path}/run/")) == [(3,)]
    assert [path.exists() for path in intermediate_paths] == [False]

    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="holds the result for"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    first, second, third, footer = (
        generate_text(rng, count) for count in (200, 30, 30, 20)
    )
    texts = [
        f"{first}\n{footer}",
        None,
        "12 34",
        f"{second}\n{footer}",
        f"{first}\n{footer}",
        f"{first} ka",
        third,
    ]
    rows = [
        (doc_id, text, "xx", "a" if doc_id else None, text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = with_clashing_columns(
        table(spark, [*rows, rows[6], (None, "", None, None, None)], DOCUMENT_SCHEMA)
    )
    docs = docs.selectExpr(
        "*", "'mine' AS score", "'mine' AS lines_removed", "'mine' AS size"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
        assert (
            docs.dtypes == input_dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
    assert ids_by_stage[:3] == [[0, 3, 4, 5, 6, 6], [0, 3, 5, 6, 6], [0, 3, 6]]
    assert ids_by_stage[3] in ([0, 3, 3, 6, 6], [0, 0, 3, 3, 6, 6])
    decoded = decode_pieces(
        corpus_pipeline.encode_as_pieces(spark, docs, str(tmp_path)),
        jobs.load_default_piece_model(),
    )
    cleaned = {0: texts[0], 3: second, 6: third}
    assert Counter(rows_of(decoded, "doc_id", "text")) == Counter(
        (doc_id, cleaned[doc_id]) for doc_id in ids_by_stage[3]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
