"""Multi-line CSV records: numbering, assembly, splitting and typing.

Lines are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import csv
import io
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from proofsheet.functions import quote_count
from proofsheet.operators.windows import running_record_ids
from proofsheet.plans import bulk
from proofsheet.schemas import SALES_COLUMNS
from proofsheet.sources.csv_records import assemble_records, csv_records, number_lines
from tests.compare import assert_same_rows


def lines_frame(spark, files: dict[str, list[str]]):
    rows, lid = [], 0
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((lid, name, i, line))
            lid += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def brute_record_ids(lines: list[str]) -> list[int]:
    out, quotes, rec = [], 0, -1
    for line in lines:
        if quotes % 2 == 0:
            rec += 1
        out.append(rec)
        quotes += line.count('"')
    return out


def test_repair_joins_broken_location_lines(spark):
    files = {"f.csv": ["id,location,qty", '1,"1 MAIN ST', "ALDER, IA", '(42.0, -93.6)",5',
                       '2,"say ""hi""",6']}
    numbered = number_lines(lines_frame(spark, files), ["file_name"], keep_quotes=True)
    got = assemble_records(numbered, ["file_name"], "").filter("record_no > 0").select(
        "first_line_no", "record").collect()
    assert_same_rows(got, [(2, '1,"1 MAIN STALDER, IA(42.0, -93.6)",5'), (5, '2,"say ""hi""",6')])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(['a,b', '"x', 'y"', '"q""r"', '', 'plain', '""', 'm"n"o"']),
                min_size=1, max_size=25),
       st.integers(min_value=1, max_value=6))
def test_record_ids_match_sequential_scan_at_any_block_size(spark, lines, block):
    frame = lines_frame(spark, {"f": lines}).withColumn("quotes", quote_count(F.col("line")))
    got = running_record_ids(frame, ["file_name"], F.col("quotes"), "line_no", block)
    ids = [r.record_no for r in got.orderBy("line_no").collect()]
    assert ids == brute_record_ids(lines)


def _sales_line(i: int, name: str, dollars: str = "12.50") -> str:
    fields = [f"B{i:011d}", "01/05/2020", "10", name, "1 ST", "ALDER", "50010", "POINT (1 2)", "1",
              "Story", "1031100", "VODKA", "1", "Vendor", "111", "Item", "12", "750", "1.00",
              "1.50", "2", dollars, "1.50", "0.40"]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


def test_load_sales_csv_quarantines_bad_width_and_money(spark):
    header = ",".join(SALES_COLUMNS)
    good = _sales_line(1, 'THE "BIG" SHOP, EAST')
    dollar = _sales_line(2, "SHOP", dollars="$12.50")
    short = ",".join(_sales_line(3, "SHOP").split(",")[:23])
    files = {"a.csv": [header + "\r", good + "\r", dollar, short, ""]}
    result = bulk.load_sales_csv(lines_frame(spark, files))
    rows = result.rows.collect()
    assert [r.store_name for r in rows] == ['THE "BIG" SHOP, EAST']
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons == ["bad_sale_dollars", "wrong_width:23"]


def test_split_fields_round_trip(spark):
    lines = ["h", 'a,"b,c",,"d""e",', ",,"]
    got = bulk.split_fields(lines_frame(spark, {"f": lines})).collect()
    for r in got:
        assert ",".join(r.fields) in lines
        assert r.n_fields == len(r.fields)


def test_record_ids_do_not_depend_on_split_with_random_files(spark):
    rng = random.Random(7)
    pool = ['1,"A', 'B",2', "3,4", '"x""y",5', "", "6,7"]
    files = {f"f{k}": [rng.choice(pool) for _ in range(40)] for k in range(3)}
    frame = number_lines(lines_frame(spark, files), ["file_name"], block_lines=5)
    for name, lines in files.items():
        ids = [r.record_no for r in frame.filter(f"file_name = '{name}'").orderBy("line_no").collect()]
        assert ids == brute_record_ids(lines)


def test_parser_agrees_with_quote_aware_split(spark, data_root):
    """Spark's CSV parse and the comma-outside-quotes split give the same
    fields on every record, and the width summed line by line equals the
    split's width, for records of any width."""
    import os

    from proofsheet.functions import split_outside_quotes, unquote_csv_field
    from proofsheet.sources.csv_records import csv_records, number_lines, raw_field
    from proofsheet.sources.tables import Tables
    for folder in ["sf0.01", "odd"]:
        lines = Tables(spark, os.path.join(data_root, folder)).sales_csv_lines
        every = assemble_records(number_lines(lines, ["file_name"], keep_quotes=True),
                                 ["file_name"], "\n")
        width_bad = every.filter(F.col("n_fields")
                                 != F.size(split_outside_quotes(F.col("record"))))
        assert width_bad.count() == 0, width_bad.limit(3).collect()
        recs = csv_records(lines, ["file_name"], "\n")
        split = F.transform(split_outside_quotes(F.col("record")), unquote_csv_field)
        checked = recs.filter("n_fields = 24").select(
            F.array(*[raw_field(i) for i in range(24)]).alias("parsed"),
            F.slice(split, 1, 24).alias("split"))
        bad = checked.filter(F.col("parsed") != F.col("split"))
        assert bad.count() == 0, bad.limit(3).collect()


def test_stray_quote_record_is_never_gathered(spark):
    # A made-up file whose second record opens a quote that never closes.
    lines = ["a,b,c", '1,"open,2', "3,4,5", "6,7,8", "9,10,11"]
    recs = csv_records(lines_frame(spark, {"f": lines}), ["file_name"], "", n_columns=3)
    got = [(r.first_line_no, r.n_fields, r.record) for r in recs.orderBy("first_line_no").collect()]
    assert got == [(2, 2, None)]
