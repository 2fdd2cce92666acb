"""Collect rows into arrays of bounded length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_paged_lists(
    df: DataFrame, key: str, element: Column, position_col: str, max_length: int
) -> DataFrame:
    """Collect each row's ``element`` into arrays of at most ``max_length``, returned as (``key``, ``value``) rows.

    ``position_col`` must hold unique integers, and each range of ``max_length`` positions forms a page. There is one
    array per key and page, so a hot key produces more arrays rather than longer ones and is spread across tasks.
    """
    if max_length < 1:
        raise ValueError(
            f"A list needs room for at least one element, not {max_length}."
        )
    page = F.try_subtract(position_col, F.pmod(position_col, F.lit(max_length)))
    paged = df.select(key, page.alias("page"), element.alias("element"))
    # Repartition first: collect_list does not shrink the data, so aggregating before the shuffle only adds a copy.
    grouped = paged.repartition(key, "page").groupBy(key, "page")
    return grouped.agg(F.collect_list("element").alias("value")).drop("page")
