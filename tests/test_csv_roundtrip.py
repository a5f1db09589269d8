"""Result logs survive a CSV round trip with both separators."""

import tempfile

import pytest

from dqlake.sources import csv_io

# Made-up values chosen to break naive CSV handling.
ROWS = [
    (1, None, "", " x ", "NA", "NULL", "02", "a,b", "a$$b", "p$", '{"x": "a\\\\b"}', 'line one\n"quoted" line two', ["a", "b"]),
    (2, "v", "w", "", "", "", "", "", "", "", "", "", None),
]
SCHEMA = ("id long, a string, b string, c string, d string, e string, f string, g string, h string, "
          "i string, j string, k string, l array<string>")


@pytest.mark.parametrize("sep", ["$$", ","])
def test_roundtrip(spark, sep):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tempfile.mkdtemp(prefix="dqlake-csv-") + "/log"
    csv_io.write_log(df, path, sep=sep)
    back = csv_io.read_log(spark, path, df.schema, sep=sep)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("sep", ["$$", ","])
def test_text_like_the_null_marker_stays_text(spark, sep):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "N", "\\N ", "a\\N", "\\N\n", "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, a string")
    path = tempfile.mkdtemp(prefix="dqlake-csv-") + "/log"
    csv_io.write_log(df, path, sep=sep)
    assert [r["a"] for r in csv_io.read_log(spark, path, df.schema, sep=sep).orderBy("id").collect()] == texts


def test_csv_tree_scan_reads_nested_files_and_excludes(spark):
    root = tempfile.mkdtemp(prefix="dqlake-tree-")
    import os
    for rel, body in [("a/2024/01/x.csv", 'k,v\n"1","one"\n'), ("a/2024/02/y", 'k,v\n"2",""\n'), ("b/skip.csv", 'k,v\n"3","no"\n')]:
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w") as fh:
            fh.write(body)
    df = csv_io.csv_tree_scan(spark, root, "k string, v string", exclude=["b/*"])
    got = sorted((r["source_file"], r["k"], r["v"]) for r in df.collect())
    assert got == [("a/2024/01/x.csv", "1", "one"), ("a/2024/02/y", "2", "")]
