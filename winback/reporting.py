"""Small summary tables that accompany a job's result, written to the ``winback`` logger."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from winback.runtime import map_concurrently
from winback.sources.scratch import materialize

logger = logging.getLogger("winback")

# Limit the rows logged per section to keep the log readable.
MAX_LOGGED_ROWS = 200

Reports = dict[str, DataFrame]


def report(sections: Mapping[str, DataFrame]) -> Reports:
    """Materialize each section, log a preview and return the full DataFrames by title."""
    dfs = list(sections.values())
    results = dict(
        zip(sections, map_concurrently(dfs[0].sparkSession, _materialize_section, dfs))
    )
    for title, (df, rows) in results.items():
        suffix = (
            f" (first {MAX_LOGGED_ROWS} rows)" if len(rows) > MAX_LOGGED_ROWS else ""
        )
        logger.info(
            "%s%s\n%s", title, suffix, format_table(df.columns, rows[:MAX_LOGGED_ROWS])
        )
    return {title: df for title, (df, _) in results.items()}


def format_table(header: Sequence[str], rows: Sequence[Sequence]) -> str:
    """Format rows as a text table with a header and aligned columns."""
    lines = [list(header), *([_format_cell(value) for value in row] for row in rows)]
    widths = [max(len(cell) for cell in column) for column in zip(*lines)]
    lines.insert(1, ["-" * width for width in widths])
    return "\n".join(
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in lines
    )


def _materialize_section(section: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """Return the materialized section and its preview rows. Small sections stay in memory."""
    preview = section.limit(MAX_LOGGED_ROWS + 1).toArrow()
    rows = list(zip(*(column.to_pylist() for column in preview.columns)))
    if len(rows) > MAX_LOGGED_ROWS:
        return materialize(section), rows
    return section.sparkSession.createDataFrame(preview, section.schema), rows


def _format_cell(value: object) -> str:
    if value is None:
        return "null"
    return (
        f"{value:.4f}" if isinstance(value, float) else str(value).replace("\n", "\\n")
    )
