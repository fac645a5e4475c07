"""Headed CSV at the edges: reading catalog exports and publishing star tables.

Quoting follows the common spreadsheet convention: a value holding a comma, double
quote, CR or LF is enclosed in double quotes with inner quotes doubled; null is an
empty unquoted field and empty text is two double quotes. Leading and trailing spaces
are kept both ways. A CSV export whose values span lines cannot be split, so each file
is read by one task; export many files, or convert to Parquet once on arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.sources.tables import conform

BYTE_ORDER_MARK = "﻿"

# Whole values a spreadsheet-style reader takes as missing (the default list of the
# pandas CSV reader).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Write a headed CSV dataset, replacing an earlier one at ``path``.

    With ``bom`` every file starts with a UTF-8 byte-order mark, placed in front of the
    first column name of its header row.
    """
    out = df
    if bom and df.columns:
        out = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    (
        out.write.mode("overwrite")
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    missing_tokens: tuple[str, ...] | None = MISSING_TOKENS,
) -> DataFrame:
    """Read a headed CSV dataset with a declared schema.

    The header row and a byte-order mark never reach the data. An empty unquoted field
    is null and ``""`` is empty text; text values equal to one of ``missing_tokens``
    also become null. Turn ``multi_line`` off for exports without line breaks inside
    values, which lets Spark split large files.
    """
    # Stands for a quoted empty field during this read, so that it stays apart from null.
    empty_mark = f"\u0001{uuid.uuid4().hex}"
    df = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", empty_mark)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )
    tokens = [t for t in (missing_tokens or ()) if t]
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    # A quoted empty field arrives as the mark; anything else empty was an unquoted null.
    fixed = {c: F.when(F.col(c) == empty_mark, F.lit("")).otherwise(F.col(c)) for c in text}
    if tokens:
        fixed = {c: F.when(~e.isin(tokens), e) for c, e in fixed.items()}
    return conform(df.withColumns(fixed), schema)
