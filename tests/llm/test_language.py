"""Tests for language identification, using synthetic languages generated from syllables."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from rentlake.llm.language import (
    find_best_spans,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows_of

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "north": ("sk", "ör", "en", "ta", "vik", "el"),
    "south": ("la", "ción", "en", "ta", "mo", "el"),
    "east": ("ко", "ли", "на", "ст", "ов"),
}


def generate_language_text(rng, language, num_words):
    return generate_text(rng, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["north"] * 60 + ["south"] * 10 + ["east"] * 5
    rows = [
        (doc_id, generate_language_text(rng, language, 60), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_cases = [(None, None, "north"), (1, "", "south"), (2, "qqq", None), rows[0]]
    return train_language_model(
        with_clashing_columns(table(spark, rows + edge_cases, SCHEMA)),
        examples_per_language=30,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (0, generate_language_text(rng, language, 8).upper(), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    labelled = identify_languages(table(spark, rows, SCHEMA), model).collect()
    assert (
        np.mean([row.lang_pred == row.lang and row.score > 0.9 for row in labelled])
        >= 0.97
    )


def test_spans_split_on_language_switches_but_not_on_single_loanword(spark, model):
    north = "😀 skör vik örsk laciónmo skvik vikör skel"
    south = "lamo moción lación molata ciónla"
    east = "коли"
    text = f"{north}. {south}; {east} ({north})"
    (row,) = identify_languages(table(spark, [(1, text)]), model).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [
        ("north", north[2:]),
        ("south", south),
        ("east", east),
        ("north", north[2:]),
    ]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(66 / 98, abs=0.01))


def test_edge_case_rows_get_valid_labels(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_language_text(rng, 'north', 5000)} {generate_language_text(rng, 'south', 40_000)}"
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, "\u0301", "ελληνικά", long_text]
    ] * 2
    labelled = identify_languages(
        with_clashing_columns(table(spark, rows)), model
    ).collect()
    assert len(labelled) == len(rows)
    for row in labelled:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1 and row.spans
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    by_text = {row.text: row for row in labelled}
    assert by_text[long_text].lang_pred == "south" and by_text["ελληνικά"].score == 0
    assert_clashing_columns_survive(labelled)


def test_filter_keeps_only_documents_with_majority_language(spark, model):
    mixed_text = (
        "skör vik örsk skvik vikör lamo moción lación molata коли наст овко лина стов"
    )
    documents = table(
        spark, enumerate(["skör vik örsk", mixed_text, "123", None])
    ).selectExpr("*", "'mine' AS score")
    assert rows_of(filter_by_language_score(documents, model)) == [
        (0, "skör vik örsk", "mine")
    ]
    assert (
        filter_by_language_score(documents.filter("doc_id = 3"), model).collect() == []
    )


def test_best_spans_match_exhaustive_search():
    counts = [5, 0, 1, 7, 7, 2, 0]
    offsets, penalty = np.cumsum([0, *counts]), 1.5
    for seed in range(10):
        scores = np.random.default_rng(seed).normal(0, 2, (3, offsets[-1]))
        span_starts, labels = find_best_spans(scores, offsets, penalty)
        actual = np.repeat(labels, np.diff(span_starts, append=offsets[-1]))
        for start, end in pairwise(offsets):
            paths = np.array(list(product(range(3), repeat=end - start)), int)
            totals = scores[paths, np.arange(start, end)].sum(axis=1) - penalty * (
                np.diff(paths) != 0
            ).sum(axis=1)
            assert actual[start:end].tolist() == paths[totals.argmax()].tolist()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, [], SCHEMA)
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert rows_of(
        identify_languages(table(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [("und", 0.0)]
