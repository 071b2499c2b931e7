"""Merkle manifests against a plain construction with lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from supportlens.llm import manifest as M


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(fields):
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(digests):
    """(root, siblings of each leaf from leaf to root)."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        for k, a in enumerate(at):
            run = level[a // 8 * 8 : a // 8 * 8 + 8]
            paths[k].append(("".join(run[: a % 8]), "".join(run[a % 8 + 1 :])))
        level = [_sha("".join(level[a : a + 8])) for a in range(0, len(level), 8)]
        at = [a // 8 for a in at]
    return level[0], paths


def _plain(rows):
    """doc_id, leaf, subroot, root and all siblings of each row."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, _leaf(r))
    inside = {g: sorted((r for r in rows if r[1] == g), key=order) for g in groups}
    trees = {g: _tree([_leaf(r) for r in own]) for g, own in inside.items()}
    root, above = _tree([trees[g][0] for g in groups])
    out = []
    for k, g in enumerate(groups):
        for row, path in zip(inside[g], trees[g][1], strict=True):
            out.append((row[0], _leaf(row), trees[g][0], root, "".join(a + b for a, b in path + above[k])))
    return out


# made-up rows: groups of different heights, a lone row, null groups and ids, repeated rows
CASES = {
    "mixed": [(i, g, f"Text é {i}") for g, n in (("en", 150), ("de", 9), ("é", 8), (None, 65), ("", 1)) for i in range(n)]
    + [(None, "en", None), (None, None, "x")] + [(7, "en", "again")] * 40,
    "many groups": [(i, f"g{i % 70}", None) for i in range(300)],
    "one row": [(1, "en", "a")],
    "one group": [(i, "en", "a") for i in range(8)],
}


@pytest.mark.parametrize("name", CASES)
def test_proofs_equal_a_plain_tree(spark, name):
    rows = CASES[name]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    fields = [F.col(c) for c in df.columns]
    built = M.build(df.select("doc_id", "lang", M.leaf(fields).alias("leaf")), "lang", "doc_id")
    proved = M.prove(built).select(
        "doc_id", "leaf", "subroot", F.lit(built.root), M.siblings(F.col("path")), M.fold(F.col("leaf"), F.col("path"))
    ).collect()
    assert sorted(map(str, (tuple(r[:5]) for r in proved))) == sorted(map(str, _plain(rows)))
    assert {r[5] for r in proved} == {built.root}


def test_altered_rows_do_not_fold_to_the_root(spark):
    rows = CASES["mixed"]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    now = M.leaf([F.col("doc_id"), F.col("lang"), M.lower_ascii(F.col("text"))])
    leaves = df.select("doc_id", "lang", M.leaf([F.col(c) for c in df.columns]).alias("leaf"), now.alias("now"), "text")
    built = M.build(leaves, "lang", "doc_id")
    found = M.prove(built).select("text", M.fold(F.col("now"), F.col("path")).alias("folded")).collect()
    assert all((r.folded == built.root) == (r.text is None or r.text == r.text.lower()) for r in found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    built = M.build(empty, "lang", "doc_id")
    assert built.root is None and M.prove(built).count() == 0
