"""Running totals over groups that span many ranges, and the creators' track records made of them."""

from __future__ import annotations

import random
import tempfile

import pytest

from binscope.operators.running import totals_before
from binscope.plans.creator_jobs import track_record


@pytest.fixture
def many_ranges(spark):
    """Ranges stay apart however small they are."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_totals_of_a_large_group(spark, many_ranges):
    draw = random.Random(5)
    rows = [(g, i, draw.choice([None, 0, 1, 5]), draw.choice([None, i])) for g, n in (("a", 3), ("b", 900), ("c", 1), ("d", 40)) for i in range(n)]
    draw.shuffle(rows)
    folder = tempfile.mkdtemp(prefix="run-totals-")
    table = spark.createDataFrame(rows, "g string, i long, n long, m long")
    found = totals_before(table, ["g"], "i", f"{folder}/ranges", sums=("n",), maxima=("m",)).collect()
    assert spark.read.parquet(f"{folder}/ranges").where("g = 'b'").select("__range").distinct().count() > 2
    assert len(found) == len(rows)
    for r in found:
        earlier = [x for x in rows if x[0] == r["g"] and x[1] < r["i"]]
        assert r["before_n"] == sum(x[2] or 0 for x in earlier)
        assert r["before_m"] == max((x[3] for x in earlier if x[3] is not None), default=None)


def test_track_record_of_odd_campaigns(spark, many_ranges):
    # Made-up campaigns with few different times, so that many end together, at a launch or before their own.
    draw = random.Random(8)
    time = lambda: draw.choice([None, *[day * 43200 for day in range(12)]])
    rows = [(i, draw.choice([None, 1, 1, 1, 2, 3]), draw.choice([None, "live", "failed", "failed ", "successful"]), time(), time()) for i in range(400)]
    rows += [(1000, 9, "failed", 900000, 5), (1001, 8, "successful", 900000, 5), (1002, 8, "failed", 900000, 4)]
    campaigns = spark.createDataFrame(rows, "campaign_id long, creator_id long, state string, launched_at long, deadline long")
    found = {r["campaign_id"]: tuple(r)[1:] for r in track_record(campaigns, tempfile.mkdtemp(prefix="run-record-")).collect()}
    assert len(found) == len(rows)
    for campaign, creator, _, launch, _ in rows:
        earlier = [
            (end, state)
            for other, by, state, _, end in rows
            if creator is not None and by == creator and other != campaign and state in ("failed", "successful") and None not in (launch, end) and end < launch
        ]
        won = sum(state == "successful" for _, state in earlier)
        last = max((end for end, _ in earlier), default=None)
        want = (len(earlier), won, won / len(earlier) if earlier else None, None if last is None else (launch - last) // 86400)
        assert found[campaign] == want, campaign


def test_no_campaigns(spark):
    none = spark.createDataFrame([], "campaign_id long, creator_id long, state string, launched_at long, deadline long")
    assert track_record(none, tempfile.mkdtemp(prefix="run-record-")).collect() == []
