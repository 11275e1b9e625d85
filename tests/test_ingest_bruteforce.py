"""Ingest jobs against a plain-Python reading of the same line rules, over whole tables."""

import math
import re

import duckdb

from tallfit.plans import features, flowers, labeled

NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
BLANK = " \t\r\n\f\v"


def _num(tok):
    if tok is None or not NUM.fullmatch(tok):
        return None
    v = float(tok)
    return v if math.isfinite(v) else None


def _table(data_dir, name, cols="line_id, dataset_id, line"):
    con = duckdb.connect()
    return con.execute(f"SELECT DISTINCT {cols} FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()


def _dims(data_dir):
    con = duckdb.connect()
    return dict(con.execute(f"SELECT dataset_id, dim FROM read_parquet('{data_dir}/datasets.parquet')").fetchall())


def _fields(text):
    return re.findall(r"[^ \t\r\n\f\v]+", text)


def test_feature_lines(spark, sf001):
    dims = _dims(sf001)
    want = {}
    for line_id, ds, line in _table(sf001, "feature_lines"):
        if line is None or not line.strip(BLANK):
            continue
        f = _fields(line)
        vals = [_num(t) for t in f]
        if len(f) == dims[ds] + 1 and all(v is not None for v in vals):
            want[line_id] = (ds, vals[:-1], vals[-1])
    got = {r["line_id"]: (r["dataset_id"], r["features"], r["label"])
           for r in features.ingest_feature_lines(spark, sf001).collect()}
    assert got == want


def test_labeled_lines(spark, sf001):
    dims = _dims(sf001)
    want = {}
    for line_id, ds, line in _table(sf001, "labeled_lines"):
        if line is None or not line.strip(BLANK):
            continue
        t = line.strip(BLANK)
        if t.count(",") != 1:
            continue
        head, tail = t.split(",")
        lab = _num(head.strip(BLANK))
        toks = re.split(r" +", tail.strip(" "))
        vals = [_num(x) for x in toks]
        if lab is not None and len(toks) == dims[ds] and all(v is not None for v in vals):
            want[line_id] = (ds, lab, vals)
    got = {r["line_id"]: (r["dataset_id"], r["label"], r["features"])
           for r in labeled.ingest_labeled_lines(spark, sf001).collect()}
    assert got == want


def test_flower_lines(spark, sf001):
    want = {}
    for line_id, ds, line in _table(sf001, "flower_lines"):
        if line is None or not line.strip(BLANK):
            continue
        f = (line[:-1] if line.endswith("\r") else line).split(",")
        if len(f) < 4:
            continue
        vals = [_num(x.strip(BLANK)) for x in f[:4]]
        if all(v is not None for v in vals):
            name = f[4].strip(BLANK) if len(f) > 4 else ""
            want[line_id] = (vals, name or None)
    got = {r["line_id"]: (r["features"], r["name"]) for r in flowers.ingest_flower_lines(spark, sf001).collect()}
    assert got == want
