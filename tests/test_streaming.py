"""Streaming jobs equal their batch counterparts, across restarts and replays.

Feed rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from proofsheet.plans import sales
from proofsheet.session import scratch_path
from proofsheet.streaming import feed, quotes
from proofsheet.streaming.state import PartitionedTable, apply_batch
from tests import fixtures as fx
from tests.compare import assert_same_rows


def _rows():
    t = dt.datetime(2020, 1, 8, 12, 0, 0)
    return [
        fx.sale("INV-00000000001", "2020-01-06", 1, "A", "ALDER", "VODKA", "10.00", 1.0, t),
        fx.sale("INV-00000000002", "2020-01-06", 1, "A", "ALDER", "WHISKY", "20.00", 2.0, t),
        fx.sale("INV-00000000003", "1/7/2020", 2, "B", "Alder", "VODKA", "5.00", 0.5, t),
        fx.sale("INV-00000000001", "2020-01-06", 1, "A", "ALDER", "VODKA", "30.00", 3.0,
                t + dt.timedelta(days=1)),
        fx.sale("INV-00000000004", "2020-02-30", 1, "A", "ALDER", "VODKA", "1.00", 1.0, t),
        fx.sale("INV-00000000002", "2020-01-06", 1, "A", "ALDER", "LIQUEUR", "20.00", 2.0,
                t + dt.timedelta(days=2)),
        fx.sale("INV-00000000005", "2020-01-08", 3, "C", None, "VODKA", "7.00", 1.0,
                t + dt.timedelta(days=40)),
    ]


def _write_batches(spark, rows, folder, cuts):
    frame = fx.feed(spark, rows)
    start = 0
    for i, cut in enumerate(cuts + [len(rows)]):
        part = spark.createDataFrame(rows[start:cut], frame.schema)
        part.coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        start = cut


def test_land_sales_survives_restart(spark):
    run = scratch_path(spark, "test-land")
    rows = _rows()
    frame = fx.feed(spark, rows)
    src = f"{run}/src"
    _write_batches(spark, rows[:4], src, [2])
    feed.land_sales(spark, feed.feed_stream(spark, f"{src}/*", frame.schema), f"{run}/t", f"{run}/c")
    _write_batches(spark, rows[4:], src + "2", [1])
    stream = feed.feed_stream(spark, f"{run}/src*/*", frame.schema)
    feed.land_sales(spark, stream, f"{run}/t", f"{run}/c2")
    got = feed.current_table(feed.FeedTables(spark, f"{run}/t", frame.schema)).collect()
    assert_same_rows(got, sales.current_sales(frame).collect())


def test_new_checkpoint_with_only_new_files_adds_them(spark):
    run = scratch_path(spark, "test-new-checkpoint")
    rows = _rows()
    frame = fx.feed(spark, rows)
    for name, part in (("one", rows[:3]), ("two", rows[3:])):
        _write_batches(spark, part, f"{run}/{name}", [])
        stream = feed.feed_stream(spark, f"{run}/{name}/*", frame.schema)
        feed.land_sales(spark, stream, f"{run}/t", f"{run}/checkpoint-{name}")
    got = feed.current_table(feed.FeedTables(spark, f"{run}/t", frame.schema)).collect()
    assert_same_rows(got, sales.current_sales(frame).collect())


def test_daily_consumption_stream_applies_corrections(spark):
    run = scratch_path(spark, "test-daily")
    rows = _rows()
    frame = fx.feed(spark, rows)
    _write_batches(spark, rows, f"{run}/src", [2, 4, 5])
    lookup = fx.fixture_strength(spark)
    feed.daily_city_consumption(spark, feed.feed_stream(spark, f"{run}/src/*", frame.schema),
                                lookup, f"{run}/t", f"{run}/c")
    got = feed.daily_consumption_table(feed.FeedTables(spark, f"{run}/t", frame.schema)).collect()
    enriched = sales.enrich_sales(sales.current_sales(frame), lookup).rows
    assert_same_rows(got, sales.daily_city_consumption(enriched).collect())


def test_watermarked_stream_drops_late_rows(spark):
    run = scratch_path(spark, "test-late")
    rows = _rows()
    frame = fx.feed(spark, rows)
    _write_batches(spark, rows, f"{run}/src", [3])
    lookup = fx.fixture_strength(spark)
    feed.daily_city_consumption(spark, feed.feed_stream(spark, f"{run}/src/*", frame.schema),
                                lookup, f"{run}/t", f"{run}/c", lateness_days=30)
    tables = feed.FeedTables(spark, f"{run}/t", frame.schema)
    dropped = sum(r.rows for r in feed.dropped_late_rows(tables).collect())
    assert dropped == 2  # one impossible date, one fetched 40 days late
    on_time, _ = feed.late_filter(frame, 30)
    enriched = sales.enrich_sales(sales.current_sales(on_time), lookup).rows
    assert_same_rows(feed.daily_consumption_table(tables).collect(),
                     sales.daily_city_consumption(enriched).collect())


def test_category_counts_move_with_refetch(spark):
    run = scratch_path(spark, "test-cat")
    rows = _rows()
    frame = fx.feed(spark, rows)
    _write_batches(spark, rows, f"{run}/src", [1, 3, 5])
    feed.category_counts(spark, feed.feed_stream(spark, f"{run}/src/*", frame.schema),
                         f"{run}/t", f"{run}/c")
    got = feed.category_counts_table(feed.FeedTables(spark, f"{run}/t", frame.schema)).collect()
    assert_same_rows(got, sales.count_categories(sales.current_sales(frame)).collect())


def test_replayed_batch_is_applied_once(spark):
    run = scratch_path(spark, "test-replay")
    frame = fx.feed(spark, _rows())
    tables = feed.FeedTables(spark, f"{run}/t", frame.schema)

    def plan():
        merged = feed.merge_feed_batch(tables, frame)
        return [(tables.current, merged.current_update),
                (tables.category_totals, feed.category_totals_update(tables, merged))]
    assert apply_batch(spark, f"{run}/t", 0, plan) is True
    assert apply_batch(spark, f"{run}/t", 0, plan) is False
    got = feed.category_counts_table(tables).collect()
    assert_same_rows(got, sales.count_categories(sales.current_sales(frame)).collect())


def test_staged_partitions_are_written_as_few_files(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id", "cast(id % 20 as int) AS part").repartition(8)
    table = PartitionedTable(spark, str(tmp_path / "t"), rows.schema, "part")
    assert table.stage(rows, 0)
    assert table.staged(0).count() == 4000
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 20
