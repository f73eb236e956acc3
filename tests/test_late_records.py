"""The warehouse from single messages against the row-by-row replay of the feeds that
these messages make up."""

import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starloom.sources.feeds import FEED_NAMES
from starloom.streaming import messages as job
from tests.replay import conflicting, read, replay
from tests.test_warehouse_replay import TABLE_COLUMNS


def replayed(feed_dir, messages, folder):
    """Lay messages out as feeds in ``folder`` and replay them, failed runs left out."""
    folder.mkdir()
    found = defaultdict(list)
    for m in messages:
        found[f"{m['feed']}_feed"].append({**json.loads(m["body"]), "snapshot_ts": m["snapshot_ts"]})
    for name in FEED_NAMES:
        schema = pq.read_schema(f"{feed_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([{c: r.get(c) for c in schema.names} for r in found[name]], schema=schema), folder / f"{name}.parquet")
    return replay(str(folder), new_carts_only=True, leave_out={s for s, _, _ in conflicting(str(folder))})


def totals(tables):
    value = {"fact_cart": "total_value", "fact_cart_item": "total"}
    return {t: (len(tables[t]), sum(r[value[t]] or 0 for r in tables[t]) if t in value else None) for t in TABLE_COLUMNS}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_records_end_in_their_own_snapshot(spark, data_dir, tmp_path, scale):
    feed_dir = f"{data_dir}/{scale}"
    applied = {r[0]: r[1] for r in job.applied_times(spark.read.parquet(f"{feed_dir}/snapshot_closings.parquet")).collect()}
    known = [m for m in read(feed_dir, "feed_messages") if m["snapshot_ts"] in applied and m["feed"] and m["body"]]
    before = totals(replayed(feed_dir, [m for m in known if m["arrived_at"] <= applied[m["snapshot_ts"]]], tmp_path / "in_time"))
    after = totals(replayed(feed_dir, known, tmp_path / "all"))
    assert before != after
    got = {r[0]: tuple(r)[1:] for r in job.apply_late_records(spark, feed_dir).collect()}
    assert got == {t: (before[t][0], after[t][0], before[t][1], after[t][1]) for t in before}
