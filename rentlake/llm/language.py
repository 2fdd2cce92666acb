"""Span-level language identification.

A word's script determines its candidate languages, and its character n-grams give it a score for each. The Viterbi
algorithm then labels all words in a text jointly, applying a penalty for each language switch.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    group_indices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_size,
)
from rentlake.llm.columns import valid_utf8_text, with_computed_columns
from rentlake.llm.scripts import SCRIPT_COUNT, Alphabet, Words, unicode_alphabet

UNDETERMINED = "und"
# The model takes 256 KB per language and is copied to every task.
MAX_LANGUAGES = 256
LONGEST_NGRAM, FEATURE_BITS = 4, 16
# A language is considered to use a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.05
# Cap on how much one word can penalize a language that uses its script, since it may be a name or a loanword.
MAX_WORD_EVIDENCE = 6.0

_NULL_FEATURE = 2**FEATURE_BITS
_SLOTS_PER_LANGUAGE = _NULL_FEATURE + 1 + SCRIPT_COUNT
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """Per-language n-gram log probabilities and script usage, with ``languages`` in descending order of frequency."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray
    alphabet: Alphabet


def train_language_model(
    documents: DataFrame, examples_per_language: int = 5000, seed: int = 0
) -> LanguageModel:
    """Train a model by counting scripts and n-grams in the full ``text`` of ``documents`` for each non-null ``lang``.

    Languages with more than ``examples_per_language`` documents are downsampled to about that many by row hash.
    Counting is distributed, and the result collected to the driver has a fixed size per language.
    """
    labelled = documents.filter("lang IS NOT NULL")
    sizes = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    languages = list(sizes) or [UNDETERMINED]
    alphabet = unicode_alphabet()

    lang_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"),
        F.get(F.lit([*sizes.values(), 1]), lang_idx),
    )
    examples = labelled.filter(bucket < examples_per_language).select(
        lang_idx.alias("number"), valid_utf8_text().alias("text")
    )
    partial_counts = examples.mapInArrow(
        partial(_count_features, alphabet, len(languages)), "slot long, count double"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _SLOTS_PER_LANGUAGE))
    counts.flat[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return LanguageModel(
        languages,
        _ngram_weights(counts[:, :_NULL_FEATURE]),
        _script_mask(counts),
        alphabet,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add the language ``spans`` of each ``text``, its dominant language by letter count (``lang_pred``) and ``score``.

    Each span has a ``lang`` and runs from the zero-based character offset ``start`` of its first word to the ``end`` of
    its last. The score is the fraction of all letters that fall in spans of the predicted language, with each span
    weighted by the probability of its label. Letters in a script that no trained language uses lower the score.

    A text that is null or has no letters gets 'und', a score of 0 and no spans. A model trained on no data always
    predicts 'und'. Ties go to the more frequent language. Rows are processed independently without a shuffle, so ids
    may be null or duplicated. Empty input returns an empty DataFrame.
    """
    return with_computed_columns(
        documents,
        valid_utf8_text(),
        partial(_label_texts, model, switch_penalty),
        _RESULT_SCHEMA,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows for which :func:`identify_languages` finds a language with at least ``min_score``."""
    predictions = identify_languages(
        documents.select("text", F.struct("*").alias("row")), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def find_best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding and return the first word index and the language of each span.

    ``scores`` has shape (language, word), and ``offsets`` marks the boundaries between texts. All texts are decoded in
    one batch, sorted longest first so that the texts still active at each step are contiguous.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_order = offsets[order][concat_ranges(0, batch_sizes)] + parent_indices(
        batch_sizes
    )
    path_scores = scores.take(step_order, axis=1)
    start = 0
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for batch_size in batch_sizes.tolist():
        current = path_scores[:, start : start + batch_size]
        current += np.maximum(previous[:, :batch_size], -penalty)
        current -= current.max(axis=0)
        previous, start = current, start + batch_size

    # Backtrack. A path that trails the best path by more than the penalty is replaced by a switch from the best path.
    word_to_column = np.empty_like(step_order)
    word_to_column[step_order] = np.arange(len(step_order))
    switches = np.append(
        -1, np.flatnonzero((path_scores < -penalty).take(word_to_column, axis=1))
    )
    labels = np.full(len(word_to_column), -1)
    first = offsets[:-1][lengths > 0]
    last = offsets[1:][lengths > 0] - 1
    while len(last):
        best_lang = path_scores[:, word_to_column[last]].argmax(axis=0)
        row_offset = best_lang * len(word_to_column)
        span_start = np.maximum(
            first,
            switches[np.searchsorted(switches, row_offset + last) - 1] - row_offset + 1,
        )
        labels[span_start] = best_lang
        first, last = first[span_start > first], span_start[span_start > first] - 1
    return np.flatnonzero(labels >= 0), labels[labels >= 0]


def _ngram_features(words: Words) -> Iterator[np.ndarray]:
    """For each n, yield the hashed n-gram feature at every vocabulary position, padding words with boundary markers."""
    padded = np.zeros(
        len(words.characters) + len(words.lengths) + LONGEST_NGRAM, np.uint64
    )
    padded[
        concat_ranges(lengths_to_offsets(words.lengths + 1)[:-1] + 1, words.lengths)
    ] = words.characters
    remaining = np.repeat(words.lengths + 2, words.lengths + 1) - concat_ranges(
        0, words.lengths + 1
    )
    hashes = np.ones(len(remaining), np.uint64)
    for length in range(1, LONGEST_NGRAM + 1):
        hashes = (
            hashes + padded[length - 1 : length - 1 + len(remaining)]
        ) * HASH_MULTIPLIER
        yield np.where(
            remaining >= length,
            (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
            _NULL_FEATURE,
        )


def _count_features(
    alphabet: Alphabet, languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((languages, _SLOTS_PER_LANGUAGE))
    for batch in batches:
        lang_idx = batch["number"].to_numpy()
        for row_idx in group_indices(lang_idx):
            texts = batch["text"].take(row_idx)
            lang_counts = counts[lang_idx[row_idx[0]]]
            for text_slice in slices_by_size(texts):
                words = alphabet.words(texts[text_slice])
                word_counts = np.bincount(words.entries, minlength=len(words.lengths))
                lang_counts[-SCRIPT_COUNT:] += np.bincount(
                    words.scripts, word_counts * words.letters, SCRIPT_COUNT
                )
                for features in _ngram_features(words):
                    lang_counts += np.bincount(
                        features,
                        np.repeat(word_counts, words.lengths + 1),
                        _SLOTS_PER_LANGUAGE,
                    )
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots, "count": counts.flat[slots]})


def _ngram_weights(counts: np.ndarray) -> np.ndarray:
    """Compute n-gram log probabilities, smoothed towards the mean across languages.

    This smoothing keeps unseen n-grams from favouring the language with the least training data.
    """
    frequencies = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    smoothed = 0.99 * frequencies + 0.01 * frequencies.mean(axis=0) + 1e-9
    # Scale the weights down: every character appears in n-grams of each length, so the features are highly correlated.
    return np.pad(np.log(smoothed) / LONGEST_NGRAM, ((0, 0), (0, 1))).astype(np.float32)


def _script_mask(counts: np.ndarray) -> np.ndarray:
    letter_counts = counts[:, -SCRIPT_COUNT:]
    return (letter_counts > 0) & (
        letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True)
    )


def _vocabulary_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Score each (language, vocabulary entry) relative to the entry's best language. Unknown scripts score 0 in all."""
    scores = np.zeros((len(model.languages), len(words.lengths)), np.float32)
    starts = lengths_to_offsets(words.lengths + 1)[:-1]
    features = list(_ngram_features(words))
    is_candidate = model.uses_script[:, words.scripts]
    for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
        scores[lang_idx] = np.add.reduceat(
            sum(model.weights[lang_idx].take(ngrams) for ngrams in features), starts
        )
    relative_scores = np.maximum(
        scores - scores.max(axis=0, where=is_candidate, initial=-np.inf),
        -MAX_WORD_EVIDENCE,
    )
    return np.where(
        is_candidate,
        relative_scores,
        np.float32(_EXCLUDED_SCORE) * is_candidate.any(axis=0),
    )


def _label_texts(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> list[pa.Array]:
    words = model.alphabet.words(texts)
    scores = _vocabulary_scores(model, words).take(words.entries, axis=1)
    span_starts, labels = find_best_spans(scores, words.offsets, switch_penalty)
    span_ends = np.append(span_starts, len(words.entries))[1:] - 1
    text_idx = np.searchsorted(words.offsets, span_starts, "right") - 1

    span_scores = np.add.reduceat(scores, span_starts, axis=1).astype(np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    confidence = likelihoods[labels, np.arange(len(labels))] / likelihoods.sum(axis=0)
    known_letters = words.letters * model.uses_script.any(axis=0)[words.scripts]
    votes = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        votes,
        (text_idx, labels),
        confidence * np.add.reduceat(known_letters[words.entries], span_starts),
    )
    letter_counts = np.diff(
        lengths_to_offsets(words.letters[words.entries])[words.offsets]
    )

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    fields = [
        pa.array(words.starts[span_starts]),
        pa.array(words.ends[span_ends]),
        lang_codes.take(labels),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"]).filter(
        letter_counts[text_idx] > 0
    )
    return [
        lang_codes.take(
            np.where(letter_counts > 0, votes.argmax(axis=1), len(model.languages))
        ),
        pa.array(np.minimum(1.0, votes.max(axis=1) / np.maximum(1, letter_counts))),
        to_list_array(
            spans,
            lengths_to_offsets(
                np.bincount(text_idx, minlength=len(texts)) * (letter_counts > 0)
            ),
        ),
    ]
