"""Explorer pages: both key spellings, damaged pages, and a plain-Python restatement."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.plans import ingest_jobs
from ledgerlens.sources import explorer as X


def _lower_keys(obj):
    if isinstance(obj, dict):
        return {k[:1].lower() + k[1:]: _lower_keys(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_lower_keys(v) for v in obj]
    return obj


def _expected_outputs(folder):
    rows = set()
    for body in pq.read_table(f"{folder}/explorer_json.parquet").column("body").to_pylist():
        try:
            doc = _lower_keys(json.loads(body))
        except json.JSONDecodeError:
            continue
        for b in doc["blocks"]:
            for t in b["tx"]:
                for o in t["out"]:
                    ts = datetime.fromtimestamp(t["time"], tz=timezone.utc).replace(tzinfo=None)
                    rows.add((b["hash"], b["height"], t["hash"], ts, o["n"], o["value"],
                              o.get("addr"), o["script"], o["spent"]))
    return rows


def test_outputs_match_plain_parse(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = str(data_root / scale)
        got = {tuple(r) for r in ingest_jobs.explorer_json_ingest(spark, folder).collect()}
        assert got == _expected_outputs(folder)


def test_both_spellings_and_damage(spark):
    lower = {"blocks": [{"hash": "h1", "height": 5, "time": 0, "n_tx": 1, "fee": 3, "size": 9,
                         "main_chain": True, "extra": {"x": 1},
                         "tx": [{"hash": "t1", "time": 60, "out": [
                             {"type": 0, "n": 0, "value": 7, "script": "6a", "spent": False}]}]}]}
    upper = {"blocks": [{"Hash": "h2", "Height": 6, "Time": 0, "N_tx": 1, "Fee": 4, "Size": 8,
                         "Main_chain": False,
                         "Tx": [{"Hash": "t2", "Time": 60, "Out": [
                             {"type": 0, "N": 1, "Value": 8, "Script": "00", "Spent": True,
                              "Addr": "a"}]}]}]}
    mixed = {"blocks": [{"hash": "h3", "Height": 7, "time": 0, "N_tx": 0, "tx": [
        {"Hash": "t3", "time": 60, "Out": [{"type": 0, "n": 2, "Value": 9, "spent": False}]}]}]}
    pages = spark.createDataFrame(
        [("p1", json.dumps(lower, indent=2)), ("p2", json.dumps(upper, indent=2)),
         ("p3", json.dumps(lower)[:-5]), ("p4", json.dumps(mixed))], "path string, body string")
    parsed = X.parse_pages(pages)
    blocks = {r["block_hash"]: (r["height"], r["tx_rows"], r["main_chain"])
              for r in X.blocks_table(X.explode_blocks(parsed)).collect()}
    assert blocks == {"h1": (5, 1, True), "h2": (6, 1, False), "h3": (7, 1, None)}
    outs = {(r["tx_hash"], r["output_n"], r["value"], r["address"])
            for r in X.outputs_table(X.explode_blocks(parsed)).collect()}
    assert outs == {("t1", 0, 7, None), ("t2", 1, 8, "a"), ("t3", 2, 9, None)}
    assert [r["path"] for r in X.damaged_pages(parsed).collect()] == ["p3"]


def test_only_one_complete_document_counts(spark):
    page = '{"blocks": [{"hash": "h", "height": 1, "tx": []}]}'
    bodies = {"plain": page + "\n", "repeated key": page[:-1] + ', "x": 1, "x": 2}', "trailing text": page + "<html>error",
              "two documents": page + page, "a list": page + "," + page, "cut": page[:-3], "empty": "", "null": None}
    parsed = X.parse_pages(spark.createDataFrame(list(bodies.items()), "path string, body string"))
    assert {r["path"] for r in X.explode_blocks(parsed).collect()} == {"plain", "repeated key"}
    assert {r["path"] for r in X.damaged_pages(parsed).collect()} == set(bodies) - {"plain", "repeated key"}


def test_a_very_large_page_is_kept(spark):
    size = 140 << 20
    page = F.concat(F.lit('{"blocks": [{"hash": "h", "note": "'), F.repeat(F.lit("x"), F.lit(size)), F.lit('"}]}'))
    parsed = X.parse_pages(spark.range(1).select(F.lit("p").alias("path"), page.alias("body")))
    assert [r["block_hash"] for r in X.blocks_table(X.explode_blocks(parsed)).select("block_hash").collect()] == ["h"]


def test_jobs_match_sql(spark, data_root):
    from conftest import assert_same_rows, duckdb_frame

    for scale in ("sf0.01", "odd"):
        folder = str(data_root / scale)
        assert_same_rows(ingest_jobs.scan_json_blocks(spark, folder),
                         duckdb_frame(folder, X.SCAN_JSON_BLOCKS_SQL))
        assert_same_rows(ingest_jobs.explorer_json_ingest(spark, folder),
                         duckdb_frame(folder, X.EXPLORER_OUTPUTS_SQL))
