"""Submitted creator lists: fields as Python's csv module reads them, placed by each file's header."""

import csv
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tubeledger import schemas
from tubeledger.operators.seed_files import csv_fields, read_submitted_lines
from tubeledger.plans.seed import load_seed_files
from pyspark.sql import functions as F


def _plain_fields(line):
    """The csv module's fields, None when a quote is left open, and the line itself where the module
    sees an error in text after a closing quote."""
    try:
        return next(csv.reader([line], strict=True)) or [""]
    except csv.Error as error:
        return None if "unexpected end" in str(error) else line


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet='a",é ', max_size=9), min_size=40, max_size=80))
def test_fields_equal_the_csv_module(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for row in df.select("line", csv_fields(F.col("line")).alias("fields")).collect():
        want = _plain_fields(row.line)
        assert want == row.line or row.fields == want, row.line


def test_very_long_fields_and_text_after_a_closing_quote(spark):
    line = '"' + 'x""y,' * 50000 + '",' + "z" * 50000 + ',"a"b'
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_fields(F.col("line"))).first()[0] == ['x"y,' * 50000, "z" * 50000, "ab"]


def test_headers_place_the_fields_and_bad_lines_are_set_aside(spark):
    files = {
        "plain.csv": ["", "handle,name", "@new,New", "@old,Other", "@new,Again", "", " @old,Spaced", "@bare"],
        "turned.csv": ["name,category,handle,extra", '"Quoted, ""Name""",x,@turned,1,2,3', "only name", ",,@nameless"],
        "no handle.csv": ["channel,name", "@lost,Lost"],
        "bad.csv": ["handle,name", '"@open,Name', ",Nobody", "  ,Blank"]}
    lines = [(i, name, line) for i, (name, line) in enumerate((n, x) for n, f in files.items() for x in f)]
    seed = spark.createDataFrame([("@old", None, False, None)], schemas.CREATOR_SEED)
    new, rejected = load_seed_files(seed, spark.createDataFrame(lines, schemas.SEED_FILES), datetime(2026, 7, 1))
    added = datetime(2026, 7, 1)
    assert {tuple(r) for r in new.collect()} == {
        ("@old", None, False, None), ("@new", "New", True, added), (" @old", "Spaced", True, added),
        ("@bare", None, True, added), ("@turned", 'Quoted, "Name"', True, added), ("@nameless", None, True, added)}
    assert {(r.line, r.reason) for r in rejected.collect()} == {
        ("only name", "no_handle"), ("channel,name", "no_handle_column"), ("@lost,Lost", "no_handle_column"),
        ('"@open,Name', "unclosed_quote"), (",Nobody", "no_handle"), ("  ,Blank", "no_handle")}


def test_no_files_leave_the_seed_unchanged(spark):
    seed = spark.createDataFrame([("@old", None, False, None)], schemas.CREATOR_SEED)
    new, rejected = load_seed_files(seed, spark.createDataFrame([], schemas.SEED_FILES))
    assert [r.handle for r in new.collect()] == ["@old"] and rejected.count() == 0
    assert read_submitted_lines(spark.createDataFrame([(1, "f", "handle")], schemas.SEED_FILES)).count() == 0
