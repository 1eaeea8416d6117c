"""Streaming jobs: the final state equals the batch job, also after a stop and restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cartwise.plans.run import ScoringRun
from cartwise.sources.tables import SCHEMAS, table_path
from cartwise.streaming import sales_streams as streams
from tests import compare

PARTS = 3


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def split_dir(request, data_root):
    """A copy of the tables with each sales table split into several arriving files."""
    source = os.path.join(data_root, request.param)
    if not os.path.isdir(source):
        pytest.skip(f"no {request.param} tables")
    out = tempfile.mkdtemp(prefix="cartwise-stream-")
    for name in SCHEMAS:
        src = table_path(source, name)
        dst = table_path(out, name)
        if name in ("store_sales", "online_sales"):
            table = pq.read_table(src)
            os.makedirs(dst)
            step = -(-table.num_rows // PARTS)
            for i in range(PARTS):
                pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i}.parquet"))
        else:
            shutil.copy(src, dst)
    return out


def _run_twice(job, spark, split_dir, **kw):
    run = ScoringRun(spark, split_dir)
    base = tempfile.mkdtemp(prefix="cartwise-stream-run-")
    store, online = table_path(split_dir, "store_sales"), table_path(split_dir, "online_sales")
    args = (spark, store, online, run.t.item_master) + kw.pop("extra", ())
    ckpt, out = os.path.join(base, "checkpoint"), os.path.join(base, "out")
    job(*args, out, ckpt, run.cfg, max_files=1, batches=1)
    return run, job(*args, out, ckpt, run.cfg, max_files=1)


def _same(a, b):
    cols = a.columns
    ra = sorted(tuple(r[c] for c in cols) for r in a.collect())
    rb = sorted(tuple(r[c] for c in cols) for r in b.select(*cols).collect())
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(compare._close(p, q) if isinstance(p, float) else p == q for p, q in zip(x, y))


def test_stream_member_affinity_restart(spark, split_dir):
    run = ScoringRun(spark, split_dir)
    run, got = _run_twice(streams.stream_member_subcat_affinity, spark, split_dir,
                          extra=(run.t.memberships, run.t.cards))
    _same(run.member_subcat_affinity, got)


def test_stream_club_popularity_restart(spark, split_dir):
    run, got = _run_twice(streams.stream_club_item_popularity, spark, split_dir)
    _same(run.club_item_popularity, got)


def test_stream_daily_visits_restart(spark, split_dir):
    run, got = _run_twice(streams.stream_daily_visits, spark, split_dir)
    _same(run.daily_visits, got)
