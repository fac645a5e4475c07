"""CSV at the edges: an export with awkward values reads back exactly; published star tables too.

The catalog rows here are made up for the test.
"""

import glob
import os
import tempfile

from oracle import multiset
from starkit.catalog import RAW_TITLES_SCHEMA, STAR_SCHEMAS
from starkit.operators.clean import clean_titles
from starkit.operators.model import build_star
from starkit.plans.jobs import export_star_csv, read_catalog_export, read_star_csv
from starkit.sources.csv import write_csv

ROWS = [
    ("s1", "Movie", "Alpha, the \"First\"", "Ann Lee", "Bo Kim, Cy Diaz", "France", "March 7, 2019", 2019, "PG", "90 min", "Dramas", "one\nline two"),
    ("s2", "TV Show", "  padded  ", None, "", "India,", "  May 1, 2020", 2020, "NA", None, "Comedies", 'say "hi", twice'),
    ("s3", "Movie", "", "ann lee", None, None, None, 2018, "R", "1 Season", None, None),
    ("s4", "Movie", "\u0001", "ann lee", None, None, None, 2018, "R", "1 Season", None, None),
]


def _folder():
    return tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_export_file_layout(spark):
    out = _folder() + "/catalog.csv"
    write_csv(spark.createDataFrame(ROWS, RAW_TITLES_SCHEMA).coalesce(1), out)
    data = open(glob.glob(out + "/*.csv")[0], "rb").read()
    assert data.startswith("﻿show_id,type,title,".encode("utf-8"))
    assert b'"Alpha, the ""First"""' in data
    assert b"s3,Movie,\"\",ann lee,,,,2018" in data


def test_catalog_export_reads_back(spark):
    raw = spark.createDataFrame(ROWS, RAW_TITLES_SCHEMA)
    out = _folder() + "/catalog.csv"
    write_csv(raw, out)
    back = read_catalog_export(spark, out)
    expected = [r if r[0] != "s2" else r[:8] + (None,) + r[9:] for r in ROWS]  # 'NA' is a missing-value token
    assert multiset(map(tuple, back.collect())) == multiset(expected)


def test_star_tables_read_back_exactly(spark):
    raw = spark.createDataFrame(ROWS, RAW_TITLES_SCHEMA)
    folder = _folder()
    star = build_star(clean_titles(raw), f"{folder}/keys")
    sizes = {r.table_name: r.rows for r in export_star_csv(star, f"{folder}/csv").collect()}
    back = read_star_csv(spark, f"{folder}/csv")
    for name, df in star.tables().items():
        written = multiset(map(tuple, df.select(*STAR_SCHEMAS[name].names).collect()))
        assert multiset(map(tuple, back.tables()[name].collect())) == written, name
        assert sizes[name] == sum(written.values())
