"""Round trips: write a table in a text format, read it back, compare.

Rows are made up for the tests; some are malformed on purpose.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofsheet.schemas import CRIME_SCHEMA
from proofsheet.sinks.text import write_delimited, write_key_value
from proofsheet.sources.files import scan_csv, scan_delimited, scan_json_lines, scan_lookup
from tests.compare import assert_same_rows

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("qty", T.IntegerType())])


def test_scan_csv_quotes_and_bad_width(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,name,qty\n1,"SHOP ONE, NORTH",5\n2,"THE ""TWO"" SHOP",6\n3,"A\nB",7\n4,short\n5,x,abc\n')
    (tmp_path / "b.csv").write_text("id,name,qty\n6,six,8\n")
    scan = scan_csv(spark, str(tmp_path / "*.csv"), SCHEMA)
    assert_same_rows(scan.rows.collect(), [("1", "SHOP ONE, NORTH", 5), ("2", 'THE "TWO" SHOP', 6),
                                           ("3", "A\nB", 7), ("6", "six", 8)])
    assert scan.rejected.count() == 2


def test_scan_json_lines_rejects_non_json(spark, tmp_path):
    (tmp_path / "q.jsonl").write_text('{"id":"1","name":"a","qty":3,"extra":1}\n{"id":"2"\n')
    scan = scan_json_lines(spark, str(tmp_path / "q.jsonl"), SCHEMA)
    assert_same_rows(scan.rows.collect(), [("1", "a", 3)])
    assert scan.rejected.count() == 1


def test_delimited_round_trip_of_crime_rows(spark, sf001, tmp_path):
    from proofsheet import jobs
    crime = jobs.ingest_crime_reports(spark, sf001).filter(~F.col("city").contains(","))
    write_delimited(crime, str(tmp_path / "crime"))
    back = scan_delimited(spark, str(tmp_path / "crime"), CRIME_SCHEMA)
    assert_same_rows(back.collect(), crime.collect())


def test_lookup_keeps_line_order(spark, tmp_path):
    (tmp_path / "s.csv").write_text("VODKA,40\nWHISKY,40\nLIQUEUR,25\nWHISKY,50\n")
    got = scan_lookup(spark, str(tmp_path / "s.csv")).collect()
    assert [(r.line_no, r.category_name, r.percent) for r in sorted(got)] == [
        (1, "VODKA", 40), (2, "WHISKY", 40), (3, "LIQUEUR", 25), (4, "WHISKY", 50)]


def test_key_value_lines_sorted(spark, tmp_path):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "k string, v long")
    write_key_value(df, str(tmp_path / "kv"), "k", "v")
    lines = [r.value for r in spark.read.text(str(tmp_path / "kv")).collect()]
    assert sorted(lines) == ["\t1", "a\t3", "b\t2"]
