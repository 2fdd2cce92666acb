"""Voronoi partitioning of shingle sets, replicating each set to every region that may contain a match.

**Pivots.** Nearly all documents are at Jaccard distance 1 from any small sample of pivot documents, so every window
would contain them all. Instead, each document, in random order, defines a pivot from its shingles that belong to no
earlier pivot. The pivots are disjoint, so one lookup per shingle gives a set's distance to all of them. Singleton
shingles, which occur in only one set, are excluded.

**Regions.** The distance from a set x to a pivot P is d(x, P) = |x - P|. The home region of x is that of its nearest
pivot. This distance satisfies the triangle inequality, so if x has home region P and y has home region Q,

    d(x, Q) <= |x - y| + d(y, Q) <= |x - y| + d(y, P) <= |x - y| + |y - x| + d(x, P).

**Windows.** If x has p singleton shingles, a Jaccard similarity of t bounds |x - y| + |y - x| by (|x| - p) / t - |x|,
excluding singletons. This bound is the window of x: it is replicated to each region whose pivot is at most that much
farther away than its nearest pivot. A negative window proves that x has no match.

**Radii.** Similarly, a match for y can miss only a bounded part of y's overlap with its pivot. The remainder is y's
required overlap (``demand``). A region prunes any replica whose overlap (``offer``) is below the minimum required by
its home sets.

**The outer region.** A set with no required overlap is far from every pivot, and may have a match that does not
overlap its nearest pivot at all. Such sets use a separate outer region as their home region.

These bounds hold for any disjoint pivots, so pivots can be built from a sample of the shingles, each identified by a
short hash, or fingerprint (``mark``).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    parent_indices,
    slices_by_size,
    run_start_mask,
)
from rentlake.llm.shingles import shingle_sets
from rentlake.llm.staging import StagedTable

OUTER_REGION = 0
# Approximate amount of input text per bucket in the shingle shuffle.
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_MIN_BUCKET_BITS = 8
_FILTER_BITS = 22

_POSTING_DTYPE = np.dtype([("mark", "<u4"), ("key", "<i8")])
# Partial counts. Summed per set, they give its size, its number of sampled shingles and its overlap with each pivot.
_COUNTS_DTYPE = np.dtype(
    [(name, "<i8") for name in ("key", "pivot", "overlap", "size", "marks")]
)


class Marking(NamedTuple):
    """Samples one in 2^``skip_bits`` shingles for the pivots. A fingerprint is a bucket id followed by 32 more bits."""

    width: int
    skip_bits: int
    bucket_bits: int

    @classmethod
    def for_corpus(cls, width: int, skip_bits: int, text_bytes: int) -> "Marking":
        num_buckets = text_bytes // _TEXT_BYTES_PER_BUCKET >> skip_bits
        return cls(width, skip_bits, max(_MIN_BUCKET_BITS, num_buckets.bit_length()))

    def marks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct fingerprints, their text indices, and each shingle set's size before sampling."""
        shingles, sizes = shingle_sets(texts, self.width)
        is_sampled = shingles <= np.uint64(2**64 - 1 >> self.skip_bits)
        fingerprints = (
            shingles[is_sampled] >> np.uint64(32 - self.skip_bits - self.bucket_bits)
        ).view(np.int64)
        text_indices = parent_indices(sizes)[is_sampled]
        is_first = run_start_mask(fingerprints, text_indices)
        return fingerprints[is_first], text_indices[is_first], sizes


def assign_regions(
    texts: DataFrame, seed_texts: pa.Table, marking: Marking, threshold: Fraction
) -> DataFrame:
    """Return each ``key`` with its set's ``size`` and the ``regions`` within its window, for :func:`explode_regions`.

    ``seed_texts`` is a small sample of ``texts`` that defines the initial pivots, which are sent to every task. The
    most frequent shingles are then looked up locally, which avoids the skew of shuffling all their sets to one task.
    """
    fingerprints, text_indices, _ = marking.marks(seed_texts["text"].combine_chunks())
    known, first_indices = np.unique(fingerprints, return_index=True)
    emit_postings = partial(
        _emit_postings,
        marking,
        known,
        seed_texts["key"].to_numpy()[text_indices[first_indices]],
    )
    postings = texts.mapInArrow(
        emit_postings, "bucket long, postings binary, tallies binary"
    )
    counts = postings.groupBy("bucket").applyInArrow(
        _count_pivot_overlaps, ", ".join(f"{name} long" for name in _COUNTS_DTYPE.names)
    )

    sums = [F.sum(name).alias(name) for name in ("overlap", "size", "marks")]
    pivot_overlaps = F.collect_list(
        F.when(F.col("overlap") > 0, F.struct("overlap", "pivot"))
    ).alias("pivots")
    set_stats = (
        counts.groupBy("key", "pivot")
        .agg(*sums)
        .groupBy("key")
        .agg(pivot_overlaps, *sums)
    )

    # Scale sizes by the threshold's numerator or denominator to stay in integer arithmetic.
    max_shared = F.col("size") - F.col("marks") + F.col("overlap")
    min_shared_scaled = F.col("size") * threshold.numerator
    set_stats = set_stats.withColumns(
        {
            "nearest": F.array_max("pivots"),
            "window": max_shared * threshold.denominator - min_shared_scaled,
        }
    )
    nearest = F.col("nearest")
    window = F.col("window")
    required_overlap = F.zeroifnull(nearest.overlap) * threshold.denominator - window

    def make_region(group: Column, overlap: Column, is_home: Column) -> Column:
        scaled_overlap = overlap * threshold.denominator
        return F.struct(
            group.alias("group"),
            scaled_overlap.alias("offer"),
            F.when(is_home, required_overlap).alias("demand"),
        )

    pivots_in_window = F.filter(
        "pivots",
        lambda x: (nearest.overlap - x.overlap) * threshold.numerator <= window,
    )
    inner_regions = F.transform(
        pivots_in_window,
        lambda x: make_region(
            x.pivot, x.overlap, (x == nearest) & (required_overlap > 0)
        ),
    )
    outer_region = make_region(
        F.lit(OUTER_REGION).cast("long"), F.col("size"), F.lit(True)
    )
    regions = F.when(
        (required_overlap <= 0) & (F.col("size") > 0),
        F.array_append(inner_regions, outer_region),
    ).otherwise(inner_regions)
    return set_stats.select("key", "size", regions.alias("regions"))


def explode_regions(assignments: DataFrame) -> DataFrame:
    """Explode the materialized output of :func:`assign_regions` into one row per set and region (``group``).

    ``is_home`` is false for replicas. Replicas below the region's minimum required overlap are pruned.
    """
    candidates = assignments.select("key", "size", F.inline("regions"))
    min_overlaps = StagedTable(
        candidates.filter("demand IS NOT NULL")
        .groupBy("group")
        .agg(F.min("demand").alias("least"))
    )
    members = min_overlaps.join_to(candidates, ["group"], "inner", ["key"]).filter(
        "offer >= least"
    )
    return members.selectExpr("key", "size", "group", "demand IS NOT NULL AS is_home")


def _emit_postings(
    marking: Marking,
    known: np.ndarray,
    known_pivots: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the ``known`` fingerprints map-side, and pack the rest into postings by bucket."""
    may_be_known = np.zeros(2**_FILTER_BITS, bool)
    may_be_known[known % 2**_FILTER_BITS] = True
    for rows in (
        batch[chunk] for batch in batches for chunk in slices_by_size(batch["text"])
    ):
        keys, first_indices = np.unique(rows["key"].to_numpy(), return_index=True)
        fingerprints, text_indices, sizes = marking.marks(
            rows["text"].take(first_indices)
        )
        candidates = np.flatnonzero(may_be_known[fingerprints & 2**_FILTER_BITS - 1])
        known_indices = np.minimum(
            np.searchsorted(known, fingerprints[candidates]), len(known) - 1
        )
        is_known = known[known_indices] == fingerprints[candidates]
        size_counts = _make_count_records(
            key=keys,
            pivot=keys,
            size=sizes,
            marks=np.bincount(text_indices, minlength=len(keys)),
        )
        counts = np.append(
            size_counts,
            _count_pairs(
                keys[text_indices[candidates[is_known]]],
                known_pivots[known_indices[is_known]],
            ),
        )
        fingerprints = np.delete(fingerprints, candidates[is_known])
        text_indices = np.delete(text_indices, candidates[is_known])

        order = np.argsort(fingerprints)
        postings = np.empty(len(fingerprints), _POSTING_DTYPE)
        postings["mark"], postings["key"] = (
            fingerprints[order] & 2**32 - 1,
            keys[text_indices[order]],
        )
        counts = counts[np.argsort(counts["key"] % 2**marking.bucket_bits)]
        posting_buckets, count_buckets = (
            fingerprints[order] >> 32,
            counts["key"] % 2**marking.bucket_bits,
        )
        buckets = np.union1d(
            posting_buckets[run_start_mask(posting_buckets)], count_buckets
        )
        payloads = [
            to_binary_array(
                records,
                np.append(np.searchsorted(record_buckets, buckets), len(records)),
            ).cast(pa.binary())
            for records, record_buckets in (
                (postings, posting_buckets),
                (counts, count_buckets),
            )
        ]
        yield pa.record_batch([buckets, *payloads], ["bucket", "postings", "tallies"])


def _count_pivot_overlaps(bucket: pa.Table) -> pa.Table:
    """Assign each shared fingerprint to the pivot of its lowest key and count overlaps. Duplicate texts count once."""
    postings = flatten_bytes(bucket["postings"].combine_chunks())[0].view(
        _POSTING_DTYPE
    )
    order = np.argsort(postings["mark"])
    is_first = run_start_mask(postings["mark"][order])
    repeated = postings[order[~(is_first & np.roll(is_first, -1))]]
    repeated = repeated[np.lexsort((repeated["key"], repeated["mark"]))]
    repeated = repeated[run_start_mask(repeated["mark"], repeated["key"])]

    run_starts = np.flatnonzero(run_start_mask(repeated["mark"]))
    doc_freqs = np.diff(run_starts, append=len(repeated))
    is_shared = np.repeat(doc_freqs > 1, doc_freqs)
    overlap_counts = _count_pairs(
        repeated["key"][is_shared],
        np.repeat(repeated["key"][run_starts], doc_freqs)[is_shared],
    )
    counts = np.append(
        overlap_counts,
        np.unique(
            flatten_bytes(bucket["tallies"].combine_chunks())[0].view(_COUNTS_DTYPE)
        ),
    )
    return pa.table({name: counts[name] for name in _COUNTS_DTYPE.names})


def _count_pairs(keys: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    order = np.lexsort((pivots, keys))
    run_starts = np.flatnonzero(run_start_mask(keys[order], pivots[order]))
    return _make_count_records(
        key=keys[order[run_starts]],
        pivot=pivots[order[run_starts]],
        overlap=np.diff(run_starts, append=len(keys)),
    )


def _make_count_records(**fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields["key"]), _COUNTS_DTYPE)
    for name, values in fields.items():
        records[name] = values
    return records
