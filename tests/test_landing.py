"""Landed deliveries: strict parsing, validation of each load by itself, import with common keys."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starkit.catalog import LANDING_FILE_NAMES, LANDING_TEXTS_SCHEMA, STAR_TABLES
from starkit.operators.model import Star
from starkit.operators.quality import validation_report
from starkit.plans import landing
from starkit.session import run_folder
from starkit.sources.landed import FILE_SCHEMAS, examined, landed_rows, parsed_batches, parsed_files, records
from starkit.sources.tables import read_source


@pytest.mark.parametrize("text,expected", [
    ("", []), ("\n\r\n", []), ("﻿a,b\r\n1,\n", [["a", "b"], ["1", None]]), ('a,"x ""y"",\nz"\n"",', [["a", 'x "y",\nz'], ["", None]]),
    (",", [[None, None]]), ('""', [[""]]), ('a"b', None), ('"a"b', None), ('"open', None), ("a\rb", None),
])
def test_records(text, expected):
    assert records(text) == expected


def test_many_files_are_passed_on_a_few_at_a_time():
    text = "TypeKey,type\n" + "1,Movie\n" * 50_000  # made up for the test
    files = pa.RecordBatch.from_pydict({"load_id": [*range(9)], "file_name": ["dim_type.csv"] * 9, "text": [text] * 8 + [None]})
    parts = list(parsed_batches(iter([files, files.slice(0, 0)])))
    assert [p.num_rows for p in parts] == [3, 3, 3]
    found = [(r["load_id"], r["status"], r["rows"]) for p in parts for r in p.to_pylist()]
    assert found == [*((k, "ok", 50_000) for k in range(8)), (8, "wrong header", None)]


@pytest.mark.parametrize("text,expected", [
    ("TypeKey,type\n1,Movie\n", ("ok", 1, 0)), ("type,TypeKey\n", ("wrong header", None, None)), ("", ("wrong header", None, None)),
    ("TypeKey,type\n1,Movie,\n-2147483648,\n2147483648,a\n1.0,a\n\"\",a\n,a", ("bad rows", 6, 4)), ("TypeKey;type\n1;\"a\n", ("malformed", None, None)),
])
def test_status(text, expected):
    assert examined("dim_type.csv", text)[:3] == expected


def test_days_and_truth_values():
    header = ",".join(f.name for f in FILE_SCHEMAS["dim_date.csv"].fields)
    row = "{},20240229,2024,Q1,2,February,9,29,Thursday,4,{}"
    rows = [row.format(*v) for v in (("2024-02-29", "true"), ("2023-02-29", "true"), ("2024-2-29", "true"), ("2024-02-29", "True"))]
    assert examined("dim_date.csv", "\n".join([header, *rows]))[:3] == ("bad rows", 4, 3)


def _delivery(types, facts, **other):
    """The nine files of a small load made up for the test."""
    files = {n: [",".join(f.name for f in FILE_SCHEMAS[n].fields)] for n in LANDING_FILE_NAMES}
    files["dim_type.csv"] += types
    files["dim_rating.csv"] += ["1,PG"]
    files["catalog.csv"] += [f"{f.split(',')[0]},,,,,,,,,,," for f in facts]
    files["fact_titles.csv"] += facts
    return {n: "\n".join(lines) for n, lines in files.items()} | {f"{k}.csv": v for k, v in other.items()}


def test_import_gives_common_keys_and_sets_bad_loads_aside(spark):
    loads = {
        1: _delivery(["1,Movie", "2,Short"], ["a,A,2019,,,1,1,", "b,B,2019,,,2,,"]),
        2: _delivery(["1,Short", "2,"], ["a,A,2019,,,1,1,", "c,C,2019,,,2,1,"]),
        3: _delivery(["1,Movie", "1,Short"], ["d,D,2019,,,1,1,"]),
        4: _delivery(["1,Movie"], ["e,E,2019,,,7,1,"]),
        5: _delivery(["1,Movie"], [], dim_type='"'),
        6: {"notes.txt": "nothing"},
    }
    rows = [(k, n, t) for k, files in loads.items() for n, t in files.items()]
    landed = spark.createDataFrame(rows + rows[:3], LANDING_TEXTS_SCHEMA)
    out = run_folder(spark, "test_landing")
    fact = landing.import_loads(landed, parsed_files(landed), out)
    assert sorted((r.load_id, r.show_id, r.TypeKey, r.RatingKey) for r in fact.collect()) == [
        (1, "a", 1, 1), (1, "b", 2, None), (2, "a", 2, 1), (2, "c", 3, 1),
    ]
    aside = {r.load_id: r.reasons for r in spark.read.parquet(f"{out}/set_aside").collect()}
    assert {k: v for k, v in aside.items() if k != 6} == {
        3: ["repeated key dim_type.csv"], 4: ["foreign_key fact_titles.TypeKey"], 5: ["file_readable dim_type.csv"],
    }
    assert len(aside[6]) == 9
    passed = {r.load_id: r.passed for r in spark.read.parquet(f"{out}/verdicts").collect()}
    assert passed == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_findings_equal_those_of_the_single_star_checks(spark, sf0001):
    landed = read_source(spark, sf0001, "landing_texts")
    found = landing.landing_validation(spark, sf0001)
    parsed = parsed_files(landed).cache()
    assert found.select("load_id").distinct().count() == landed.select("load_id").distinct().count()
    whole = found.filter("severity <> 'fatal'")
    worst = whole.groupBy("load_id").agg(F.count_if(~F.col("passed")).alias("n")).orderBy(F.desc("n"), "load_id").first().load_id
    own = parsed.filter(F.col("load_id") == worst)
    star = Star(**{t: landed_rows(own, f"{t}.csv") for t in STAR_TABLES})
    expected = validation_report(landed_rows(own, "catalog.csv"), star).collect()
    assert sorted(map(tuple, expected)) == sorted(tuple(r)[1:] for r in whole.filter(F.col("load_id") == worst).collect())
