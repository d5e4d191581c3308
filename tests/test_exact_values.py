"""Values that readers and writers must keep exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from proofsheet.functions.dates import parse_sale_date
from proofsheet.functions.text import decimal_text
from proofsheet.plans.reports import file_year
from proofsheet.runs import _write_csv
from proofsheet.sources.files import scan_delimited


def test_csv_keeps_outer_blanks(spark, tmp_path):
    rows = [("ALDER ", "1"), ("ALDER", "2"), (" ALDER", "3")]
    _write_csv(spark.createDataFrame(rows, "city string, n string"), f"{tmp_path}/out")
    lines = [r.value for r in spark.read.text(f"{tmp_path}/out").collect()]
    assert sorted(lines) == sorted(",".join(r) for r in rows)


def test_year_comes_from_the_base_name(spark):
    names = ["hdfs://nn:8020/reports/offenses_2019.xlsx", "/2018/crime 2021.xlsx", "2020.xlsx", "/2018/none.xlsx"]
    rows = spark.createDataFrame([(n,) for n in names], "f string").select(file_year(F.col("f")).alias("y")).collect()
    assert [r.y for r in rows] == [2019, 2021, 2020, None]


def test_separator_is_taken_literally(spark, tmp_path):
    for i, sep in enumerate(["|", ".", "||", "\t", "+"]):
        path = tmp_path / f"{i}.txt"
        path.write_text(f"a{sep}12{sep}b\n")
        assert [tuple(r) for r in scan_delimited(spark, str(path), spark.createDataFrame([], "x string, n int, y string").schema, sep).collect()] == [("a", 12, "b")]


def test_time_part_must_be_a_time(spark):
    texts = ["2020-01-06", "2020-01-06T00:00:00.000", "2020-01-06 10:30", "2020-01-06T10:30:00Z", "2020-01-06Tjunk", "2020-01-06 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_sale_date(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, True, True, False, False]


def test_decimal_text_reads_back_to_the_same_double(spark):
    values = [-9.876543210987654e-4, 1e-20, 5e-324, 1.5e7, -123456789.125, 1e22, 1.7976931348623157e308, 0.0, -12.5]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", decimal_text(F.col("v")).alias("t")).collect()
    assert all(float(r.t) == r.v and "E" not in r.t for r in rows)
