"""Tests for the quality classifier, using synthetic high- and low-quality texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rentlake.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    PADDING,
    ByteNetwork,
    chunk_texts,
    fit_network,
)
from rentlake.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def good(rng):
    return " ".join(
        f"{generate_text(rng, rng.randint(4, 12)).capitalize()}."
        for _ in range(rng.randint(3, 30))
    )


def bad(rng):
    tokens = words(rng, rng.randint(20, 200))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:1] * len(tokens)),
        ]
    )


def generate_examples(seed, count):
    rng = random.Random(seed)
    return [(doc_id, good(rng) if doc_id % 3 else bad(rng)) for doc_id in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    edge_case_labels = [(None, 1), (1, 1), (2, None), (150, 1), (150, 0), (999, 0)]
    documents = table(
        spark,
        [
            *generate_examples(1, 150),
            *generate_examples(1, 2),
            (150, None),
            (None, "no id"),
        ],
    )
    return train_quality_model(
        with_clashing_columns(documents),
        table(spark, labels + edge_case_labels, LABEL_SCHEMA),
        steps=150,
    )


def test_classifies_unseen_texts_accurately(spark, model):
    scored = score_quality(table(spark, generate_examples(2, 120)), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 3 > 0) for row in scored]) >= 0.95
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [(7, text) for text in [*EDGE_CASE_TEXTS, "long text. " * 300_000]] * 2
    scored = score_quality(
        with_clashing_columns(table(spark, rows)).selectExpr("*", "'old' AS Score"),
        model,
    ).collect()
    by_text = {row.text: row.score for row in scored}
    assert len(scored) == len(rows) and by_text[None] == pytest.approx(by_text[""])
    assert all(
        0 <= row.score <= 1 and row.score == pytest.approx(by_text[row.text], abs=1e-5)
        for row in scored
    )
    assert_clashing_columns_survive(scored)


def test_start_and_end_of_long_text_are_weighted_equally(model):
    rng = random.Random(3)
    good_text = " ".join(good(rng) for _ in range(20))
    bad_text = " | ".join(words(rng, 30_000))
    good_score, bad_last_score, bad_first_score = model.probabilities(
        pa.array([good_text, good_text + bad_text, bad_text + good_text])
    )
    assert good_score > 0.7 > bad_last_score == pytest.approx(bad_first_score, abs=0.02)


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 5000]
)
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    chunks, counts = chunk_texts(pa.array([b"before", text, b"after"]))
    text_chunks = [bytes(chunk[chunk != PADDING].tolist()) for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and all(
        chunk in text for chunk in text_chunks
    )
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = random.Random(4)
    labels = np.array([1.0, 0.0])
    texts = pa.array([rng.randbytes(CHUNK_BYTES) for _ in labels])
    chunks, counts = chunk_texts(texts)
    network = ByteNetwork(
        *(
            weights.astype(float)
            for weights in fit_network(chunks, counts, labels, 2, seed=0)
        )
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(network, network.gradient(chunks, labels)):
        base_loss = compute_loss()
        max_index = np.abs(gradient).argmax()
        weights.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-2, abs=1e-6
        )


def test_model_trained_on_empty_input_predicts_probability_one_half(spark):
    empty_df = table(spark, [])
    model = train_quality_model(empty_df, table(spark, [], LABEL_SCHEMA))
    assert model.probabilities(pa.array(["a", ""])).tolist() == [0.5, 0.5]
    assert score_quality(empty_df, model).collect() == []
