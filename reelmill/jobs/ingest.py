"""Load text files into typed tables, quarantining invalid lines."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.sources import formats
from reelmill.sources.store import TableStore
from reelmill.sources.tables import CATEGORIES, MEASURE_SCHEMA

log = logging.getLogger(__name__)

_LABELLED_CATEGORIES_SCHEMA = ", ".join(
    ["id STRING", *(f"{column} STRING" for column in CATEGORIES), "label INT"]
)

PARSERS = {
    "ratings": formats.parse_ratings,
    "movies": formats.parse_movies,
    "points": formats.parse_points,
    "measures": partial(formats.parse_declared, schema=MEASURE_SCHEMA),
    "categories": partial(formats.parse_declared, schema=_LABELLED_CATEGORIES_SCHEMA),
}


def ingest(store: TableStore, dataset: str, lines_df: DataFrame) -> dict[str, int]:
    """Write valid lines to the ``<dataset>`` table and rejected lines to ``<dataset>_quarantine``.

    Headers are dropped. Both tables are overwritten in a single pass, so reruns are idempotent. Returns the
    valid, header and rejected line counts, which sum to the input line count.
    """
    parsed_df = PARSERS[dataset](lines_df)
    counter = formats.LineCounter(parsed_df)
    status = F.col("status")
    quarantine = f"{dataset}_quarantine"
    destination = F.when(status == formats.VALID, dataset).when(
        status != formats.HEADER, quarantine
    )
    tables = {
        dataset: formats.valid_rows(parsed_df).columns,
        quarantine: formats.rejected_lines(parsed_df).columns,
    }
    store.replace_divided(counter.lines, destination, tables)
    line_counts = counter.result()
    log.info("%s lines: %s", dataset, line_counts)
    return line_counts
