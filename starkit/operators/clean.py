"""Cleaning operators: fill defaults, parse dates, normalize text, repair misplaced values.

All of them are projections: they keep every row, need no shuffle and fuse into one
whole-stage-codegen span when chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.catalog import TITLE_CATALOG, CatalogSpec
from starkit.functions.dates import parse_date
from starkit.functions.text import contains_pattern, normalize


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of a table."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_defaults(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Replace nulls, and only nulls, with a fixed label per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in labels.items()})


def parse_dates(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse a day-added text column into a date; padding is tolerated, failures give null."""
    return df.withColumn(out or column, parse_date(column))


def normalize_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Flatten line breaks and strip whitespace in every (or the given) text column."""
    cols = text_columns(df) if columns is None else columns
    return df.withColumns({c: normalize(c) for c in cols})


def repair_misplaced(df: DataFrame, source: str, target: str, pattern: str, filler: str) -> DataFrame:
    """Where ``source`` contains ``pattern``, move it to ``target`` and set ``source`` to ``filler``.

    Both new values are computed from the original row in one projection.
    """
    hit = contains_pattern(source, pattern)
    return df.withColumns(
        {
            target: F.when(hit, F.col(source)).otherwise(F.col(target)),
            source: F.when(hit, F.lit(filler)).otherwise(F.col(source)),
        }
    )


def misplaced_rows(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` contains ``pattern``; a null never matches."""
    return df.filter(contains_pattern(column, pattern))


def clean_titles(raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The catalog's cleaning: fill, parse the day added, normalize the other text, repair."""
    filled = fill_defaults(raw, spec.fill_labels)
    dated = parse_dates(filled, spec.date_column)
    others = [c for c in text_columns(raw) if c != spec.date_column]
    normalized = normalize_text(dated, others)
    return repair_misplaced(
        normalized, spec.misplaced_source, spec.misplaced_target, spec.misplaced_pattern, spec.misplaced_filler
    )
