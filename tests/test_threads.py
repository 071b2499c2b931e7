"""Thread roots by pointer jumping against walking each chain in Python."""

from __future__ import annotations

import pytest

from supportlens.operators import joins as J
from supportlens.operators.threads import thread_roots


def _walk(parents):
    roots = {}
    for node in parents:
        cur, seen = node, set()
        while parents.get(cur) in parents and cur not in seen:
            seen.add(cur)
            cur = parents[cur]
        roots[node] = cur
    return roots


@pytest.mark.parametrize("forced_split", [False, True])
def test_roots(spark, monkeypatch, forced_split):
    if forced_split:
        monkeypatch.setattr(J, "BROADCAST_ROW_LIMIT", 0)
        monkeypatch.setattr(J, "MAX_HOT_KEYS", 5)
    # made-up reply links: a 40-deep chain, a fan-out, a parent missing from the export, repeated ids
    rows = [(f"c{i}", f"c{i - 1}" if i else None) for i in range(40)]
    rows += [(f"f{i}", "hub") for i in range(30)] + [("hub", None)]
    rows += [("orphan", "gone"), ("child", "orphan"), ("c5", "c4"), ("solo", None)]
    df = spark.createDataFrame(rows, "message_id string, in_reply_to string")
    got = {r.message_id: r.root for r in thread_roots(df).collect()}
    parents = {}
    for mid, parent in rows:
        if parent is not None:
            parents[mid] = min(parent, parents.get(mid, parent))
    want = _walk({m: parents.get(m) for m, _ in rows})
    assert got == {m: (r if r is not None else m) for m, r in want.items()}
    assert got["c39"] == "c0" and got["f7"] == "hub" and got["child"] == "orphan" and got["solo"] == "solo"


def test_a_cycle_takes_its_smallest_id(spark):
    # made-up replies: two cycles, one with a tail of smaller ids, and a chain beside them
    rows = [("b", "c"), ("c", "d"), ("d", "b"), ("a", "b"), ("aa", "a"), ("x", "y"), ("y", "x"), ("m", None), ("n", "m")]
    df = spark.createDataFrame(rows, "message_id string, in_reply_to string")
    got = {r.message_id: r.root for r in thread_roots(df).collect()}
    assert got == {"a": "b", "aa": "b", "b": "b", "c": "b", "d": "b", "x": "x", "y": "x", "m": "m", "n": "m"}
