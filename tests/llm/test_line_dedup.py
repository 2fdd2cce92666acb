"""Tests for line deduplication and its suffix array, compared with a pure Python reference on synthetic lines."""

import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest

from rentlake.llm import staging
from rentlake.llm.line_dedup import drop_repeated_lines
from rentlake.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows_of


def remove_duplicate_line_runs(texts, min_lines, min_line_chars):
    """Yield each deduplicated text and the number of lines removed.

    At each line, remove the longest run that also starts at an earlier line, if it meets a length threshold.
    """
    seen_suffixes = []
    for text in texts:
        lines, drop_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        nonblank = [lines[i].encode().strip().decode() for i in nonblank_indices]
        for start, line in enumerate(nonblank):
            run_length = max(
                (
                    len(commonprefix([nonblank[start:], suffix]))
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            if run_length >= min_lines:
                drop_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + run_length - 1] + 1,
                    )
                )
            if run_length and min_line_chars and len(line) >= min_line_chars:
                drop_indices.add(nonblank_indices[start])
            seen_suffixes.append(nonblank[start:])
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in drop_indices
        ), len(drop_indices)


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 7], [5, 1], k=rng.choice([1, 2, 3, 4, 8, 9, 16]))
        for _ in range(40)
    ]
    sequences += [[0] * 20, [0] * 19 + [7], [0] * 20]
    rows = [
        (seq_id, pos, len(seq), symbol)
        for seq_id, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    array = SuffixArray(
        table(spark, rows, "sequence long, position int, length int, symbol long")
    )

    entries = sorted(
        array.entries(max_lcp=100).collect(), key=lambda entry: entry.place
    )
    suffixes = [sequences[entry.sequence][entry.position :] for entry in entries]
    assert [entry.place for entry in entries] == list(
        range(len(rows))
    ) and suffixes == sorted(suffixes)
    assert [entry.lcp for entry in entries] == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]
    prefixes = [
        suffix[:3] if len(suffix) >= 3 else rank for rank, suffix in enumerate(suffixes)
    ]
    intervals = {
        (sequence, position): interval
        for sequence, position, interval in array.intervals(3).collect()
    }
    assert [intervals[entry.sequence, entry.position] for entry in entries] == list(
        map(prefixes.index, prefixes)
    )


@pytest.mark.parametrize(
    ("min_lines", "min_line_chars", "broadcast_bytes"),
    [(1, 50, 2**20), (2, 50, 2**20), (3, None, 0)],
)
def test_removes_later_duplicates_of_maximal_runs(
    spark, monkeypatch, min_lines, min_line_chars, broadcast_bytes
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    common_lines = ["", " ", "a", " a\r", "b", "c", "d", "é" * 49, "é" * 50]
    lines = [
        [
            rng.choice([*common_lines, generate_text(rng, 6)])
            for _ in range(rng.randint(1, 8))
        ]
        for _ in range(150)
    ]
    texts = [*map("\n".join, lines), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "z\n" * 7]
    deduplicated = drop_repeated_lines(
        with_clashing_columns(table(spark, enumerate(texts))), min_lines, min_line_chars
    )
    actual = sorted(deduplicated.collect())
    expected = list(remove_duplicate_line_runs(texts, min_lines, min_line_chars))
    assert [(row.text, row.lines_removed) for row in actual] == expected
    assert_clashing_columns_survive(actual)


def test_short_line_is_kept_once_regardless_of_document_frequency(spark):
    rows = [
        (doc_id, f"story {doc_id}\nAll rights reserved.\nend {doc_id}")
        for doc_id in range(30)
    ]
    expected = [
        (*rows[0], 0),
        *((doc_id, f"story {doc_id}\nend {doc_id}", 1) for doc_id in range(1, 30)),
    ]
    rows += [(30, "x\nfirst"), (31, "second\nx")]
    expected += [(30, "x\nfirst", 0), (31, "second", 1)]
    assert Counter(rows_of(drop_repeated_lines(table(spark, rows)))) == Counter(
        expected
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (None, "a\nb\nc"),
        (5, "a\nb"),
        (5, "a\nb"),
        (6, "x\na\n\nb"),
        (6, "x\na\n\nb"),
        (7, f"{long_text}\na\nb"),
    ]
    expected = [
        (None, "c", 2),
        (5, "a\nb", 0),
        (5, "a\nb", 0),
        (6, "x", 3),
        (6, "x", 3),
        (7, long_text, 2),
    ]
    assert Counter(rows_of(drop_repeated_lines(table(spark, rows)))) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(table(spark, [])).collect() == []
