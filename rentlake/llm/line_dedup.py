"""Deleting the later copies of runs of lines throughout a corpus. Only built-in functions are used.

Each document becomes a sequence of line ids. A line that occurs once can be in no repeat, so only the stretches between
such lines enter the suffix array. Its LCP intervals hold the occurrences of each repeated run. The earliest stays, and
the others, which overlap along a longer repeat, merge into maximal runs that are deleted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.columns import pack_rows, row_key, salt_columns, unpack_rows
from rentlake.llm.duplicates import dedup_priority
from rentlake.llm.staging import StagedTable
from rentlake.llm.suffix_array import SuffixArray
from rentlake.operators.joins import hot_keys_from_counts, salted_join
from rentlake.operators.lineage import materialize

_WHITESPACE = " \t\r\v\f"


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_line_chars: int | None = 50
) -> DataFrame:
    """``documents`` without the later copies in their ``text``, and with the number of ``lines_removed``.

    A run of at least ``min_lines`` lines goes if the same run starts earlier: in a document with a smaller ``doc_id``,
    or further up in its own. So by default every later copy of a line goes, however short or rare the line is, and its
    first occurrence stays. A higher ``min_lines`` spares shorter runs, but for their lines of at least
    ``min_line_chars`` characters.

    Lines end at a line feed. They are compared without the white space around them, by a 63-bit hash. Blank lines are
    passed over, and go only from within a deleted run. What stays is not altered; a text may become empty.

    A null text stays null, and rows without an id come last. Rows of one id are ordered by a hash of their text. Rows
    that agree in both are one document, and all get its result. An empty table gives an empty one.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    key = row_key(documents, "doc_id", "text")
    # Even where each line goes by itself, it takes runs of two to tell which blank lines lie within a repeat.
    depth = max(min_lines, 2)
    stretches = materialize(
        _repeated_line_sequences(_explode_lines(documents, key), depth)
    )
    entries = stretches.join(
        SuffixArray(stretches).intervals(depth), ["sequence", "position"]
    )
    copies = _find_duplicate_runs(entries, 1 if min_lines == 1 else min_line_chars)
    doomed = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("line_no", "last_line_no")))
    )
    edits = StagedTable(copies.groupBy("key").agg(doomed.alias("doomed")))

    rows = edits.join_to(
        pack_rows(documents, key), ["key"], "left", salt_columns("doc_id")
    )
    rows = rows.withColumn(
        "lines", F.when(F.isnotnull("doomed"), F.split("row.text", "\n"))
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "doomed")
    text = F.coalesce(
        F.array_join(F.transform(staying, lambda number: F.get("lines", number)), "\n"),
        "row.text",
    )
    return unpack_rows(
        rows,
        {
            "text": text,
            "lines_removed": F.zeroifnull(F.array_size("doomed")).cast("long"),
        },
    )


def _explode_lines(documents: DataFrame, key: Column) -> DataFrame:
    """Each line that is not blank, with its ``line_no``, its ``rank`` among these lines, its id and its length."""

    def described(line: Column, number: Column) -> Column:
        symbol = F.shiftrightunsigned(F.xxhash64(line), 1)
        return F.struct(
            number.alias("line_no"),
            symbol.alias("symbol"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    lines = F.filter(F.transform(trimmed, described), lambda line: line.chars > 0)
    listed = materialize(
        documents.select(
            key.alias("key"), "doc_id", lines.alias("lines")
        ).dropDuplicates(["key"])
    )
    ranked = listed.select("key", "doc_id", F.posexplode("lines").alias("rank", "line"))
    return ranked.select("key", "doc_id", "rank", "line.*")


def _repeated_line_sequences(lines: DataFrame, min_lines: int) -> DataFrame:
    """The repeated lines as sequences of neighbours, each with the line at which a shortest run from it would end."""
    candidates = _filter_shared_values(lines, "symbol", ["key", "rank"])
    gaps = F.col("rank") - F.row_number().over(
        Window.partitionBy("key").orderBy("rank")
    )
    stretch = Window.partitionBy("key", "gaps")
    in_order = stretch.orderBy("rank")
    described = {
        "sequence": F.xxhash64("key", "gaps"),
        "position": F.row_number().over(in_order) - 1,
        "length": F.count("*").over(stretch).cast("int"),
        "last_line_no": F.lead("line_no", min_lines - 1).over(in_order),
    }
    return (
        candidates.withColumn("gaps", gaps).withColumns(described).drop("gaps", "rank")
    )


def _find_duplicate_runs(entries: DataFrame, min_line_chars: int | None) -> DataFrame:
    """The runs, from ``line_no`` to ``last_line_no``, that are not the earliest of their interval.

    At depth 1 an interval is all suffixes that start with the same line, so it is named after that line's id.
    """
    runs = entries.filter("last_line_no IS NOT NULL")
    if min_line_chars is not None:
        alone = {"interval": F.bitwise_not("symbol"), "last_line_no": F.col("line_no")}
        runs = runs.unionByName(
            entries.filter(F.col("chars") >= min_line_chars).withColumns(alone)
        )
    start = F.struct(dedup_priority("doc_id").alias("document"), "line_no")
    return _filter_shared_values(
        runs, "interval", ["key", "line_no"], F.min(start).alias("first")
    ).filter(start != F.col("first"))


def _filter_shared_values(
    rows: DataFrame, column: str, spread_by: list[str], *summaries: Column
) -> DataFrame:
    """The ``rows`` that share their value in ``column`` with another, each with the ``summaries`` of all that do."""
    shared = materialize(
        rows.groupBy(column)
        .agg(F.count("*").alias("count"), *summaries)
        .filter("count > 1")
    )
    return salted_join(
        rows,
        shared.drop("count"),
        [column],
        "inner",
        spread_by,
        hot_keys_from_counts(shared, [column]),
    )
