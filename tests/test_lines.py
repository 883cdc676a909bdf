"""Landed lines that may be broken; all lines are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from encore.sources import lines

SCHEMA = StructType().add("k", StringType()).add("n", IntegerType()).add("note", StringType())


def test_lines_fit_whole_or_are_kept_whole(spark):
    found = {
        'a,1,x': ("a", 1, "x", None),
        ' "a" ,+7, "b ': (' "a" ', 7, ' "b ', None),
        ',,': (None, None, None, None),
        'a,-2147483648,': ("a", -2147483648, None, None),
    } | {line: (None, None, None, line) for line in (
        'a,2147483648,x', 'a, 1,x', 'a,1.0,x', 'a,1', 'a,1,x,', 'a,"1,2",x', "", "a,1٢,x", "plain text")}
    rows = spark.createDataFrame([(line,) for line in found], "value string")
    read = rows.select("value", *lines.fit_line(F.col("value"), SCHEMA)).collect()
    assert {r["value"]: tuple(r)[1:] for r in read} == found


def test_later_files_are_added_with_the_first_types(spark, tmp_path):
    landing, table, state = tmp_path / "in", f"{tmp_path}/table", f"{tmp_path}/state"
    landing.mkdir()
    (landing / "1.csv").write_text("k,n,note\na,1,\nbroken\n")
    assert lines.load_lines(spark, str(landing), table, state, SCHEMA).count() == 2
    (landing / "2.csv").write_text("k,n,note\nb,2,y\nb,2,y\n")
    other = StructType().add("k", StringType()).add("n", StringType()).add("note", StringType())
    for _ in range(2):  # the second run finds nothing new
        found = lines.load_lines(spark, str(landing), table, state, other)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(
            [("a", 1, None, None), (None, None, None, "broken"), ("b", 2, "y", None), ("b", 2, "y", None)], key=str)
