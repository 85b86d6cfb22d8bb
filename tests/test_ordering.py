"""Tests that range-partitioned row numbers and running sums match those from a plain sort."""

import random

import pytest
from pyspark.sql import functions as F

from reelmill.operators.ordering import number_rows, running_sums
from tests.support import assert_rows_equal

_RNG = random.Random(1)
ROWS = [
    (i, _RNG.choice(["hot"] * 8 + ["cold", None]), _RNG.randrange(4))
    for i in range(400)
]
SCHEMA = "id INT, kind STRING, v INT"


def _get_rows_up_to(row, rows):
    return [other for other in rows if (-other[2], other[0]) <= (-row[2], row[0])]


def _group(row):
    return [other for other in ROWS if other[1] == row[1]]


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_row_numbers_span_range_partitions(table, as_if_large, by):
    numbered_df = number_rows(table(SCHEMA, ROWS), [F.desc("v"), "id"], "number", by)
    assert_rows_equal(
        numbered_df,
        [
            (*row, len(_get_rows_up_to(row, _group(row) if by else ROWS)))
            for row in ROWS
        ],
    )


@pytest.mark.parametrize("small", [False, True])
def test_running_sums_span_range_partitions(table, as_if_large, small):
    sums_df = running_sums(
        table(SCHEMA, ROWS), [F.desc("v"), "id"], {"s": F.col("v")}, ["kind"], small
    )
    expected = [
        (
            *row,
            sum(r[2] for r in _get_rows_up_to(row, _group(row))),
            sum(r[2] for r in _group(row)),
        )
        for row in ROWS
    ]
    assert_rows_equal(sums_df, expected)
