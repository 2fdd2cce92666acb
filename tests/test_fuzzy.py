"""Tests for edit-distance matching, validated against brute force on synthetic names from a small alphabet."""

import random
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from rentlake.operators.fuzzy import (
    MAX_SMALL_LOOKUP_ENTRIES,
    MAX_SMALL_TEXT_LENGTH,
    NameLookup,
)
from rentlake.operators.one_edit import one_edit_patterns
from rentlake.operators.segments import assign_blocks, edit_distance_join
from rentlake.operators.stacking import create_small_dataframe
from tests.support import edit_distance, rows_of


def generate_random_names(seed, count, longest=7, prefixes=("",)):
    rng = random.Random(seed)
    return [
        rng.choice(prefixes) + "".join(rng.choices("abé🏠", k=rng.randint(0, longest)))
        for _ in range(count)
    ]


ENTRIES = list(enumerate([None, "", "ab", "ab", *generate_random_names(1, 40)]))
SPELLINGS = list(enumerate([None, "", "AB", "b" * 500, *generate_random_names(2, 150)]))


def make_lookup(spark, entries, **options):
    return NameLookup(
        create_small_dataframe(spark, entries, "key int, name string"),
        "key",
        "name",
        F.lower,
        **options
    )


def compute_edit_distances(spelling, entries=ENTRIES):
    candidates = (
        []
        if spelling is None
        else [(key, name) for key, name in entries if name is not None]
    )
    return sorted(
        (edit_distance(spelling.lower(), name), key) for key, name in candidates
    )


@pytest.mark.parametrize("way", ["in the row", "common spellings first", "by join"])
@pytest.mark.parametrize(
    ("max_distance", "keep"), [(0, "all"), (2, "best"), (3, "all")]
)
def test_all_matching_strategies_agree_with_brute_force(spark, way, max_distance, keep):
    df = create_small_dataframe(spark, SPELLINGS, "row int, spelling string")
    lookup = make_lookup(
        spark,
        ENTRIES,
        small_entries=3 if way == "by join" else MAX_SMALL_LOOKUP_ENTRIES,
    )
    sample_df = df.filter("row % 2 = 0") if way == "common spellings first" else None
    matched_df = lookup.match(df, "spelling", max_distance, "match", keep, sample_df)

    expected = []
    for row_id, spelling in SPELLINGS:
        matches = [
            match
            for match in compute_edit_distances(spelling)
            if match[0] <= max_distance
        ] or [(None, None)]
        expected += [
            (row_id, spelling, *match)
            for match in (matches if keep == "all" else matches[:1])
        ]
    assert lookup.is_small == (way != "by join")
    assert rows_of(matched_df) == expected


@pytest.mark.parametrize(
    "entries", [ENTRIES, list(enumerate(generate_random_names(3, 600))), [(1, None)]]
)
def test_finds_nearest_entry_at_any_distance(spark, entries):
    df = create_small_dataframe(
        spark, SPELLINGS[:30], "row int, spelling string"
    ).withColumn("name", F.lower("spelling"))
    nearest_df = make_lookup(spark, entries).nearest(df, "name", "nearest")
    expected = [
        (row_id, *(compute_edit_distances(spelling, entries) or [(None, None)])[0])
        for row_id, spelling in SPELLINGS[:30]
    ]
    assert rows_of(nearest_df, "row", "nearest_distance", "nearest_id") == expected


@pytest.mark.parametrize(("max_distance", "max_block_size"), [(1, 2), (2, 8), (3, 40)])
def test_splitting_oversized_blocks_preserves_all_matches(
    spark, max_distance, max_block_size
):
    names = sorted(
        set(
            generate_random_names(
                4, 120, prefixes=("", "carrer de ", "carer de ", "xcarrer d")
            )
        )
    )
    candidates = sorted(set(generate_random_names(5, 200, prefixes=("", "carrer de "))))
    pairs_df = edit_distance_join(
        create_small_dataframe(spark, [(name,) for name in names], "name string"),
        create_small_dataframe(
            spark, [(name,) for name in candidates], "candidate string"
        ),
        max_distance,
        max_block_size,
    )
    all_pairs = [
        (name, candidate, edit_distance(name, candidate))
        for name in names
        for candidate in candidates
    ]
    assert rows_of(pairs_df) == [pair for pair in all_pairs if pair[2] <= max_distance]


def test_long_common_prefix_does_not_cause_row_explosion(spark):
    rng = random.Random(8)
    suffixes = sorted({"".join(rng.choices(ascii_lowercase, k=6)) for _ in range(2000)})
    prefix = "passatge de la mare de deu del port i del coll "
    names_df = create_small_dataframe(
        spark,
        [(prefix + suffix, suffix) for suffix in suffixes],
        "name string, ending string",
    )
    candidates_df = names_df.toDF("candidate", "other")
    probes_df, entries_df, _ = assign_blocks(names_df, candidates_df, 2)
    assert entries_df.count() <= 10 * len(suffixes) and probes_df.count() <= 40 * len(
        suffixes
    )

    all_pairs_df = names_df.crossJoin(candidates_df).selectExpr(
        "name", "candidate", "levenshtein(ending, other) AS distance"
    )
    assert rows_of(edit_distance_join(names_df, candidates_df, 2)) == rows_of(
        all_pairs_df.filter("distance <= 2")
    )


def test_large_lookup_collisions_match_brute_force(spark):
    entries = [(key, name) for key, name in ENTRIES if name is not None]
    all_pairs = [
        (a, b, edit_distance(first, second))
        for (a, first), (b, second) in combinations(entries, 2)
    ]
    collisions_df = make_lookup(spark, ENTRIES, small_entries=3).collisions(2)
    assert rows_of(collisions_df) == [pair for pair in all_pairs if pair[2] <= 2]


def test_collisions_compare_names_without_normalization(spark):
    lookup = make_lookup(
        spark,
        [(1, "raval"), (2, "raval"), (3, "rabal"), (4, "RAVAL"), (5, None), (6, None)],
    )
    assert rows_of(lookup.collisions(2)) == [(1, 2, 0), (1, 3, 1), (2, 3, 1)]


def test_lookup_is_not_small_when_name_exceeds_length_limit(spark):
    assert not make_lookup(spark, [(1, "a" * (MAX_SMALL_TEXT_LENGTH + 1))]).is_small


def test_match_rejects_existing_output_column(spark):
    with pytest.raises(ValueError, match="district_id"):
        make_lookup(spark, ENTRIES).match(
            spark.sql("SELECT 'a' AS name, 1 AS district_id"), "name", 2, "district"
        )


def test_texts_share_pattern_iff_edit_distance_is_one(spark):
    long_text = "".join(random.Random(6).choices("ab", k=140))
    edits = [("x", 1), ("x", 0), ("", 1)]
    variants = [
        long_text[:i] + inserted + long_text[i + n_deleted :]
        for i in (0, 63, 64, 65, 128, 139)
        for inserted, n_deleted in edits
    ]
    texts = sorted(
        {
            long_text,
            *variants,
            *generate_random_names(7, 80, longest=4),
            "1:",
            ":1",
            "1",
        }
    )
    patterns_df = one_edit_patterns(
        create_small_dataframe(spark, [(text,) for text in texts], "text string"),
        "text",
        "text",
    )
    pairs_df = (
        patterns_df.join(patterns_df.toDF("other", "value"), "value")
        .filter("node < other")
        .drop("value")
        .distinct()
    )
    assert rows_of(pairs_df) == [
        pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1
    ]
