"""Numbered lines of text files, and reports over rejects."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from pesoflow.functions.text import split_quoted
from pesoflow.sources.lines import read_lines


def test_lines_are_numbered_alike_in_ranges_of_any_size(spark, tmp_path):
    mark = "\ufeff"
    files = {
        "a b+c%.csv": f"{mark}id,fecha\n1,x\n\n\"two\nlines\"\r\n,,\r3\t \n",
        "long.csv": "\n".join(f"línea {i} " + "y" * (i % 37) for i in range(900)),
        "plain.csv": f"id\n{mark}2\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    lines = {n: t.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n") for n, t in files.items() if t}
    expected = sorted((n, i + 1, line) for n, found in lines.items() for i, line in enumerate(found))
    size, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = spark.conf.get(size), spark.conf.get(cost)
    try:
        for n in ("700", "64m"):
            spark.conf.set(size, n)
            spark.conf.set(cost, "1")
            assert sorted(tuple(r) for r in read_lines(spark, str(tmp_path)).collect()) == expected
    finally:
        spark.conf.set(size, before[0])
        spark.conf.set(cost, before[1])


def test_only_enclosing_quotes_hide_commas(spark):
    cases = {
        'a,b "x" c,d': ["a", 'b "x" c', "d"],
        '5" pipe,7" pipe,x': ['5" pipe', '7" pipe', "x"],
        ' "a, ""b""" ,"",\t" c "': ['a, "b"', None, "c"],
        '"open,b': ['"open', "b"],
        '"a" b "c",d': ['"a" b "c"', "d"],
        "x\x01y,z": ["x\x01y", "z"],
        ",,": [None, None, None],
        "": [None],
        '"' + '""' * 50_000 + '",b': ['"' * 50_000, "b"],
    }
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(cases)], "i int, line string")
    got = {r["i"]: r["cells"] for r in frame.select("i", split_quoted(F.col("line")).alias("cells")).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
