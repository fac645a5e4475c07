"""Strict parsing of small CSV files that arrive as texts, one row per file."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.catalog import LANDING_FILE_NAMES, RAW_TITLES_SCHEMA, STAR_SCHEMAS
from starkit.sources.csv import BYTE_ORDER_MARK

# The table that each expected file holds.
FILE_SCHEMAS = {n: STAR_SCHEMAS.get(n.removesuffix(".csv"), RAW_TITLES_SCHEMA) for n in LANDING_FILE_NAMES}
FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"|([^",\r\n]*+))(,|\r?\n|\Z)')
WHOLE_NUMBER = re.compile(r"-?0*[0-9]{1,10}")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
# Characters of text whose records a task holds at once, beyond those of one file.
HELD = 1 << 20
PARSED = pa.schema({
    "load_id": pa.int64(), "file_name": pa.string(), "status": pa.string(), "rows": pa.int64(), "bad_rows": pa.int64(),
    "records": pa.list_(pa.list_(pa.string())),
})


def records(text: str) -> list[list[str | None]] | None:
    """The records of a CSV text, blank ones left out; None if it breaks the quoting rules.

    An unquoted empty field is None, a quoted one empty text.
    """
    text, out, record, at, more = text.removeprefix(BYTE_ORDER_MARK), [], [], 0, False
    while at < len(text) or more:
        field = FIELD.match(text, at)
        if not field:
            return None
        record.append((field[2] or None) if field[1] is None else field[1].replace('""', '"'))
        at, more = field.end(), field[3] == ","
        if not more:
            if record != [None]:
                out.append(record)
            record = []
    return out


def fits(value: str | None, kind: T.DataType) -> bool:
    """Whether a field can be read as a column's type; a missing value always can."""
    if value is None or isinstance(kind, T.StringType):
        return True
    if isinstance(kind, T.BooleanType):
        return value in ("true", "false")
    if isinstance(kind, T.IntegerType):
        return bool(WHOLE_NUMBER.fullmatch(value)) and -(2**31) <= int(value) < 2**31
    if not DAY.fullmatch(value):
        return False
    try:
        dt.date.fromisoformat(value)
    except ValueError:
        return False
    return True


def examined(name: str, text: str) -> tuple[str, int | None, int | None, list | None]:
    """``status, rows, bad_rows, records`` of one file; records only where all of them can be loaded."""
    found, fields = records(text), FILE_SCHEMAS[name].fields
    if found is None:
        return "malformed", None, None, None
    if not found or found[0] != [f.name for f in fields]:
        return "wrong header", None, None, None
    rows = found[1:]
    bad = sum(len(r) != len(fields) or not all(fits(v, f.dataType) for v, f in zip(r, fields)) for r in rows)
    return ("bad rows" if bad else "ok"), len(rows), bad, (None if bad else rows)


def parsed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ``load_id, file_name, text``, a few files at a time."""
    for b in batches:
        found, held = [], 0
        for at, (load, name, text) in enumerate(zip(b["load_id"], b["file_name"], b["text"]), 1):
            text = text.as_py() or ""
            found.append((load.as_py(), name.as_py(), *examined(name.as_py(), text)))
            held += len(text)
            # Records take many times the room of their text, so they are passed on before many files are parsed.
            if held >= HELD or at == b.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), PARSED)], schema=PARSED)
                found, held = [], 0


def parsed_files(landed: DataFrame) -> DataFrame:
    """Each expected file of each load, once: ``load_id, file_name, status, rows, bad_rows, records``."""
    files = landed.filter(F.col("file_name").isin(LANDING_FILE_NAMES)).dropDuplicates(["load_id", "file_name"])
    return files.select("load_id", "file_name", "text").mapInArrow(
        parsed_batches, "load_id long, file_name string, status string, rows long, bad_rows long, records array<array<string>>"
    )


def landed_rows(parsed: DataFrame, name: str) -> DataFrame:
    """The typed rows of one kind of file over all loads, with their ``load_id``."""
    rows = parsed.filter(F.col("file_name") == name).select("load_id", F.explode("records").alias("_r"))
    return rows.select("load_id", *(F.col("_r")[k].cast(f.dataType).alias(f.name) for k, f in enumerate(FILE_SCHEMAS[name].fields)))
