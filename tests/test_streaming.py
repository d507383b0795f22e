import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from curvewise import schemas
from curvewise.operators import curves
from curvewise.plans import stream_jobs
from curvewise.sources.positions import current_positions
from curvewise.sources.quotes import load_quotes
from curvewise.sources.tables import InputTables
from curvewise.streaming import positions as position_streams
from curvewise.streaming import quotes as quote_streams
from curvewise.streaming.loads import LoadMerger
from curvewise.streaming.store import LatestWinsStore


def _same(a, b):
    cols = sorted(b.columns)
    a, b = a.select(cols), b.select(cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_by_load_time(raw, folder, parts):
    """Write the feed as ``parts`` files, newest loads first, to stream out of order."""
    ranked = raw.withColumn("_p", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col("loaded_at").desc())))
    for p in range(1, parts + 1):
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def _stage(spark, src, dest, name):
    """Deliver one written part into the inbox as a single flat Parquet file."""
    os.makedirs(dest, exist_ok=True)
    (part,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
    shutil.copy(os.path.join(src, part), os.path.join(dest, f"{name}.parquet"))


def test_quote_stream_with_late_lines_and_a_restart(spark, odd_dir, scratch_dir):
    raw = InputTables(spark, odd_dir).rate_quotes()
    parts = _split_by_load_time(raw, os.path.join(scratch_dir, "parts"), 3)
    inbox = os.path.join(scratch_dir, "inbox")
    root, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    _stage(spark, parts[0], inbox, "a")
    handler = quote_streams.CurveUpkeep(spark, root)
    quote_streams.start(quote_streams.quote_stream(spark, inbox, "*.parquet"), handler, ck).awaitTermination()
    # A stop, then the older loads arrive: a new handler resumes from the checkpoint.
    _stage(spark, parts[1], inbox, "b")
    _stage(spark, parts[2], inbox, "c")
    handler = quote_streams.CurveUpkeep(spark, root)
    quote_streams.start(quote_streams.quote_stream(spark, inbox, "*.parquet"), handler, ck).awaitTermination()
    assert _same(quote_streams.typed_quotes(handler.store), load_quotes(raw))
    clean = curves.clean_wide(curves.align_raw_quotes(raw))
    assert _same(handler.clean_history(), curves.clean_long(clean))
    assert _same(handler.base_curves(), curves.base_curve_long(curves.latest_wide(clean)))


def test_a_correction_can_empty_a_curve(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)
    tenors = ["1M", "3M", "6M", "1Y", "2Y", "5Y", "10Y", "20Y", "30Y"]
    rows = [("Z", t, dt.date(2024, 1, 1), "4.0", "f", t0) for t in tenors]
    handler = quote_streams.CurveUpkeep(spark, os.path.join(scratch_dir, "state"))
    handler(spark.createDataFrame(rows, schemas.RATE_QUOTES), 0)
    assert handler.clean_history().count() == 9
    fixes = [("Z", t, dt.date(2024, 1, 1), ".", "f", t1) for t in tenors[:3]]
    handler(spark.createDataFrame(fixes, schemas.RATE_QUOTES), 1)
    assert handler.clean_history().count() == 0 and handler.base_curves().count() == 0
    # Replaying a batch after a failure leaves the tables as they were.
    handler(spark.createDataFrame(fixes, schemas.RATE_QUOTES), 1)
    assert handler.clean_history().count() == 0
    assert quote_streams.typed_quotes(handler.store).where(F.col("yield_pct").isNull()).count() == 3


def test_position_stream_keeps_the_latest_version(spark, odd_dir, scratch_dir):
    pos = InputTables(spark, odd_dir).positions()
    folder = os.path.join(scratch_dir, "pos")
    pos.orderBy(F.col("updated_at").desc()).repartition(4).write.parquet(folder)
    handler = position_streams.PositionUpkeep(spark, os.path.join(scratch_dir, "state"))
    stream = position_streams.position_stream(spark, folder, "*.parquet")
    quote_streams.start(stream, handler, os.path.join(scratch_dir, "ck")).awaitTermination()
    assert _same(handler.current(), current_positions(pos))


def test_load_merge_resumes_after_a_stop(spark, odd_dir, scratch_dir):
    raw = InputTables(spark, odd_dir).rate_quotes()
    root = os.path.join(scratch_dir, "loads")
    assert LoadMerger(spark, root, dates_per_merge=200).merge(raw, stop_after=2) == 2
    again = LoadMerger(spark, root, dates_per_merge=200)
    assert again.progress().count() == 400
    assert again.merge(raw) > 0
    assert _same(again.quotes(), load_quotes(raw))
    assert again.merge(raw) == 0


def test_store_stays_small_and_survives_a_stop_at_any_write(spark, scratch_dir, monkeypatch):
    store = LatestWinsStore(spark, os.path.join(scratch_dir, "store"), ("id",), "at", schemas.schema_from_spec("id bigint, at int, value string"))
    batch = lambda at, *ids: spark.createDataFrame([(i, at, f"{i} at {at}") for i in ids], store.schema)
    values = lambda: {r["id"]: r["at"] for r in store.current().collect()}
    files = lambda: sum(f.endswith(".parquet") for _, _, names in os.walk(store.path) for f in names)
    for at in range(8):
        store.merge(batch(at, 1, at + 2, 5_000_000))
        store.merge(batch(at - 1, 1))  # older, so it changes nothing
    want = {1: 7, 5_000_000: 7, **{at + 2: at for at in range(8)}}
    assert values() == want and files() == 4
    write = store._write
    for stopped in (1, 2):
        def stop(rows, copy):
            if copy == stopped:
                # As if Spark had deleted the old files of the partition and not yet moved the new ones in.
                shutil.rmtree(os.path.join(store.path, f"copy={copy}", "id_range=0"))
                raise RuntimeError("stopped")
            write(rows, copy)
        monkeypatch.setattr(store, "_write", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.merge(batch(10 + stopped, 3))
        assert values() == (want if stopped == 1 else {**want, 3: 12})
        monkeypatch.setattr(store, "_write", write)
        store.merge(batch(10 + stopped, 3))
        want[3] = 10 + stopped
        assert values() == want and files() == 4


def _load(tenor, value, day, hour=0):
    return ("Z", tenor, dt.date(2024, 1, 1), value, "f", dt.datetime(2024, 2, day, hour, tzinfo=dt.timezone.utc))


def test_loads_merge_in_any_order_and_more_than_once(spark, scratch_dir):
    # Made-up quotes: the newest date first, then an older one, then more lines for it.
    merger = LoadMerger(spark, os.path.join(scratch_dir, "loads"))
    frame = lambda *rows: spark.createDataFrame(list(rows), schemas.RATE_QUOTES)
    values = lambda: {r["tenor"]: r["yield_pct"] for r in merger.quotes().collect()}
    assert merger.merge(frame(_load("1M", "5", 9))) == 1
    assert merger.merge(frame(_load("1M", "4", 3), _load("3M", "4", 3))) == 1
    assert merger.merge(frame(_load("6M", "3", 3, 5), _load("3M", "6", 3, 5))) == 1
    assert values() == {"1M": 5.0, "3M": 6.0, "6M": 3.0}
    with pytest.raises(Exception, match="unparseable quote value"):
        merger.merge(frame(_load("1Y", "junk", 10)))
    assert values() == {"1M": 5.0, "3M": 6.0, "6M": 3.0} and merger.progress().count() == 3


def test_schema_mismatch_fails_before_streaming(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    spark.createDataFrame([("x", 1)], "curve_id string, tenor int").write.parquet(folder)
    with pytest.raises(ValueError):
        quote_streams.quote_stream(spark, folder, "*.parquet")


@pytest.fixture()
def folder_of_tables(spark, odd_dir, scratch_dir):
    """Tables that are folders of several files, one beside the other."""
    tables = InputTables(spark, odd_dir)
    tables.rate_quotes().repartition(3).write.parquet(os.path.join(scratch_dir, "rate_quotes.parquet"))
    tables.positions().repartition(3).write.parquet(os.path.join(scratch_dir, "positions.parquet"))
    return scratch_dir


def test_clean_curves_stream_from_a_table_of_several_files(spark, odd_dir, folder_of_tables):
    want = curves.clean_long(curves.clean_wide(curves.align_raw_quotes(InputTables(spark, odd_dir).rate_quotes())))
    assert _same(stream_jobs.stream_clean_curves(spark, folder_of_tables), want)


def test_positions_stream_from_a_table_of_several_files(spark, odd_dir, folder_of_tables):
    assert _same(stream_jobs.stream_current_positions(spark, folder_of_tables), current_positions(InputTables(spark, odd_dir).positions()))


def test_latest_curves_stream_from_a_table_of_several_files(spark, odd_dir, folder_of_tables):
    clean = curves.clean_wide(curves.align_raw_quotes(InputTables(spark, odd_dir).rate_quotes()))
    assert _same(stream_jobs.stream_latest_curve(spark, folder_of_tables), curves.base_curve_long(curves.latest_wide(clean)))


def test_quotes_stream_from_a_table_of_several_files(spark, odd_dir, folder_of_tables):
    assert _same(stream_jobs.stream_quote_ingest(spark, folder_of_tables), load_quotes(InputTables(spark, odd_dir).rate_quotes()))
