"""Streaming jobs: upserts, late copies, resume after a stop, and batch equality."""

from __future__ import annotations

import os
import tempfile
from martspark.streaming import jobs as streams
from tests.rawdata import raw_frame

ORDER = ("o{}", "c{}", "delivered", "2018-01-0{} 10:00:00", None, None, None, "2018-01-20 00:00:00")


def _orders(ids, day=1):
    return [tuple(v.format(i) if v and "{}" in v else v for v in ORDER[:3])
            + (f"2018-01-0{day} 10:00:00",) + ORDER[4:] for i in ids]


def _drop(spark, folder, name, rows, table="raw_orders"):
    raw_frame(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    (part,) = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/source/{name}.parquet")


def test_stage_orders_upserts_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.makedirs(f"{root}/source")
    _drop(spark, root, "a", _orders([1, 2, 3]))
    _drop(spark, root, "b", _orders([3, 4]))
    args = (spark, f"{root}/source", f"{root}/target", f"{root}/ck", 1)
    streams.run_until_done(streams.stage_orders_stream(*args))
    assert streams.read_staged_orders(spark, f"{root}/target").count() == 4
    # A stop, then more files, among them a late copy of an early order.
    _drop(spark, root, "c", _orders([1, 5], day=2)[:1] + _orders([5]))
    streams.run_until_done(streams.stage_orders_stream(*args))
    out = streams.read_staged_orders(spark, f"{root}/target")
    assert sorted(r.order_id for r in out.collect()) == ["o1", "o2", "o3", "o4", "o5"]
    # Running again with nothing new adds nothing.
    streams.run_until_done(streams.stage_orders_stream(*args))
    assert streams.read_staged_orders(spark, f"{root}/target").count() == 5


def test_daily_orders_count_distinct_orders(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.makedirs(f"{root}/source")
    _drop(spark, root, "a", _orders([1, 2], day=1))
    _drop(spark, root, "b", _orders([2, 3], day=1) + _orders([7], day=3))
    args = (spark, f"{root}/source", f"{root}/target", f"{root}/ck", 1)
    streams.run_until_done(streams.daily_orders_stream(*args))
    _drop(spark, root, "c", _orders([4], day=1))
    streams.run_until_done(streams.daily_orders_stream(*args))
    got = {r.purchase_date.isoformat(): r.orders for r in streams.read_daily_orders(spark, f"{root}/target").collect()}
    assert got == {"2018-01-01": 4, "2018-01-03": 1}
