"""Aggregate the standard measures over typed records, for any grouping or set of subtotals.

The measures are ``n_rows``, ``n_incidents`` (distinct incident numbers) and the sums of the crew, casualty
and alarm counts.

Distinct counts are not additive, so a plain ``cube`` would shuffle every record once per subtotal. Instead,
each group's incident numbers are stored in a bitmap of 64-bit words, which are merged with bitwise OR. Records
are scanned once and pre-aggregated at the finest grain, and exact subtotals are computed by merging those
aggregates. The word index is part of the shuffle key, so a skewed group is spread across many tasks.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    shiftright,
    when,
)

from emberlake.schema import MEASURE_FIELDS

MEASURES = ("n_rows", "n_incidents", *MEASURE_FIELDS)
GROUPING_MASK_COLUMN = "totals_mask"


def _sum_exprs(*names: str) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in names]


def _build_incident_bitmaps(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    return records.groupBy(*keys, shiftright("incident_number", 6).alias("word")).agg(
        count("*").alias("n_rows"),
        expr("bit_or(shiftleft(1L, incident_number & 63)) AS bits"),
        *_sum_exprs(*MEASURE_FIELDS),
    )


def _aggregate_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bitmaps.groupBy(*keys).agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        expr("coalesce(sum(bit_count(bits)), 0) AS n_incidents"),
        *_sum_exprs(*MEASURE_FIELDS),
    )


def totals(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the measures by ``keys``, or return a single grand total if ``keys`` is empty."""
    return _aggregate_bitmaps(_build_incident_bitmaps(records, keys), keys)


def compute_subtotals(
    records: DataFrame, keys: Sequence[str], grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate the measures for multiple grouping sets, each a subset of ``keys``, in a single scan.

    Keys outside a row's grouping set are null; ``totals_mask`` (see :func:`grouping_mask`) distinguishes these
    from nulls in the data. Empty input produces no rows.
    """
    merged = (
        _build_incident_bitmaps(records, keys)
        .groupingSets(
            [["word", *grouping_set] for grouping_set in grouping_sets], "word", *keys
        )
        .agg(
            grouping_id().cast("int").alias(GROUPING_MASK_COLUMN),
            bit_or("bits").alias("bits"),
            *_sum_exprs("n_rows", *MEASURE_FIELDS),
        )
    )
    return _aggregate_bitmaps(merged, [GROUPING_MASK_COLUMN, *keys])


def grouping_mask(keys: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Return a bitmask of the keys not in ``grouping_set``, with the last key as the least significant bit."""
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping_set
    )


def totals_by_each_key(
    records: DataFrame, keys: dict[str, Column], name_column: str, value_column: str
) -> DataFrame:
    """Aggregate the measures by each key separately, with one row per key name and value. Keys must share a type."""
    names = [f"by_{name}" for name in keys]
    subtotals = compute_subtotals(
        records.withColumns(dict(zip(names, keys.values()))),
        names,
        [[name] for name in names],
    )
    labels = [
        when(col(GROUPING_MASK_COLUMN) == grouping_mask(names, [name]), label)
        for name, label in zip(names, keys)
    ]
    return subtotals.select(
        coalesce(*labels).alias(name_column),
        coalesce(*names).alias(value_column),
        *MEASURES,
    )


def cube_of(keys: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets for a cube: every subset of ``keys``."""
    return [
        subset
        for size in range(len(keys), -1, -1)
        for subset in combinations(keys, size)
    ]


def rollup_of(keys: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets for a rollup: every prefix of ``keys``."""
    return [keys[:size] for size in range(len(keys), -1, -1)]
