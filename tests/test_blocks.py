"""Block decoding, flattening, addresses and the archive audit on hand-built blocks."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerlens.functions.addresses import base58check, encode_payload, segwit_address
from ledgerlens.functions.blockcodec import MalformedBlock, decode_block
from ledgerlens.operators import ledger
from ledgerlens.plans.ingest_jobs import ingest_archive, read_ingested
from ledgerlens.sources import blocks as B

# A two-transaction block built for these tests (its proof of work is not valid): header,
# transaction count, a legacy coinbase, and a SegWit transaction spending it.
HEADER = ("00000020" + "00" * 32
          + "fcdbeea9e8b2a32e1fa45123cc88e0bf00e0cb6a0001237b043203f0fcef935c"
          + "f009a461" + "ffff001d" + "feffffff")
COINBASE = ("01000000010000000000000000000000000000000000000000000000000000000000000000ffffffff"
            "0151ffffffff0100f2052a010000001976a914" + "11" * 20 + "88ac00000000")
SPEND = ("020000000001011" "5d126eda73ef843796035d7c51be6286a7cb732d305364acab8d06bc1f58a41"
         "0000000000ffffffff03005ed0b20000000017a914" + "22" * 20 + "87f06c357700000000160014"
         + "11" * 20 + "0000000000000000016a0102abcd00000000")
BLOCK_HEX = HEADER + "02" + COINBASE + SPEND

FIRST_HASH = "418af5c16bd0b8ca4a3605d332b77c6a28e61bc5d735607943f83ea7ed26d115"
SECOND_HASH = "2e01781ce8edd06dc84704c6c74dd5354652e41f9cd3212cdfdd0bbcb5508640"


def test_decode_hand_block():
    block = decode_block(bytes.fromhex(BLOCK_HEX))
    assert block["block_hash"] == "3d12c42aeff958e07691942b5f58713e0ea2a84b84ebea92236846985d74655d"
    assert (block["version"], block["bits"], block["nonce"]) == (536870912, 486604799, 4294967294)
    assert block["time"] == 1638140400
    first, second = block["txs"]
    assert first["tx_hash"] == FIRST_HASH and not first["segwit"]
    assert first["inputs"][0]["prev_output_index"] == 4294967295
    assert [o["value"] for o in first["outputs"]] == [5_000_000_000]
    assert second["tx_hash"] == SECOND_HASH and second["segwit"]
    assert second["inputs"][0]["witness"] == [bytes.fromhex("abcd")]
    assert [o["value"] for o in second["outputs"]] == [3_000_000_000, 1_999_990_000, 0]


def test_witness_bytes_do_not_change_the_id():
    changed = BLOCK_HEX.replace("0102abcd00000000", "0102ffff00000000")
    assert decode_block(bytes.fromhex(changed))["txs"][1]["tx_hash"] == SECOND_HASH


def test_truncated_and_oversized_counts_fail():
    with pytest.raises(MalformedBlock):
        decode_block(bytes.fromhex(BLOCK_HEX[:-20]))
    with pytest.raises(MalformedBlock):
        decode_block(bytes.fromhex(HEADER + "fdff00"))
    # Bytes after the last transaction are ignored.
    assert decode_block(bytes.fromhex(BLOCK_HEX + "00ff"))["tx_count"] == 2


def test_address_vectors():
    assert encode_payload("p2pkh", bytes.fromhex("11" * 20)) == "12ZEw5Hcv1hTb6YUQJ69y1V7uhcoDz92PH"
    assert encode_payload("p2sh", bytes.fromhex("22" * 20)) == "34oVnh4gNviJGMnNvgquMeLAxvXJuaRVMZ"
    assert base58check(0, bytes.fromhex("22" * 20)) == "147Us9aEq2PvBC5wobBJw1yEpQEbPKzssA"
    assert base58check(0, b"") == "1Wh4bh"
    # Published vectors of BIP 173 (version 0) and BIP 350 (version 1).
    assert segwit_address(0, bytes.fromhex("751e76e8199196d454941c45d1b3a323f1433bd6")) == \
        "bc1qw508d6qejxtdg4y5r3zarvary0c5xw7kv8f3t4"
    assert segwit_address(1, bytes.fromhex(
        "79be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798")) == \
        "bc1p0xlxvlhemja6c4dqv22uapctqupfhlxm9h8z3k2e72q4k9hcz7vqzk5jj0"


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, body string")


def test_marker_and_standard_addresses_in_spark(spark):
    from ledgerlens.functions.addresses import with_addresses

    scripts = ["76a914" + "11" * 20 + "88ac", "a914" + "22" * 20 + "87", "0014" + "11" * 20,
               "0020" + "33" * 32, "0020" + "33" * 31 + "14", "", "6a", "0140aa"]
    df = spark.createDataFrame([(bytes.fromhex(s),) for s in scripts], "script binary")
    marker = [r["address"] for r in with_addresses(df, mode="marker").collect()]
    assert marker == ["12ZEw5Hcv1hTb6YUQJ69y1V7uhcoDz92PH", "147Us9aEq2PvBC5wobBJw1yEpQEbPKzssA",
                      "12ZEw5Hcv1hTb6YUQJ69y1V7uhcoDz92PH", "11faJ88SLQvidgy9NS67g47o6Lk4eXkWr",
                      "1Wh4bh", "1Wh4bh", "1Cy7de7u", "13kgYqRpP8"]
    std = with_addresses(df).collect()
    assert [r["script_type"] for r in std] == ["p2pkh", "p2sh", "p2wpkh", "p2wsh", "p2wsh",
                                               "other", "other", "other"]
    assert std[2]["address"].startswith("bc1q") and std[3]["address"].startswith("bc1q")
    assert std[5]["address"] == "script:" + "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_scan_cleans_dedups_and_drops_empty(spark):
    rows = [("landing/blocks/blk7.dat", BLOCK_HEX.upper() + "\r\n"),
            ("landing/blocks/blk7.dat", BLOCK_HEX.upper() + "\r\n"),
            ("landing/blocks/blk8.dat", "  \n"),
            ("landing/blocks/blk9.dat", "<html>503</html>")]
    scanned = B.scan_raw_blocks(_files(spark, rows)).orderBy("path").collect()
    assert [(r["path"][-8:], r["height"]) for r in scanned] == [("blk7.dat", 7), ("blk9.dat", 9)]
    assert scanned[0]["hex"] == BLOCK_HEX


def test_ingest_and_audit_and_flows(spark, tmp_path):
    rows = [("landing/blocks/blk100.dat", BLOCK_HEX + "\n"),
            ("landing/blocks/blk100.dat", BLOCK_HEX + "\n"),
            ("landing/blocks/blk101.dat", ""),
            ("landing/blocks/blk102.dat", BLOCK_HEX[:-30]),
            ("landing/blocks/blk103.dat", "zz" + BLOCK_HEX)]
    files = _files(spark, rows)
    out = str(tmp_path / "ingest")
    ingest_archive(files, out)
    blocks = read_ingested(spark, out, "blocks").collect()
    assert len(blocks) == 1 and blocks[0]["ts"] == datetime(2021, 11, 28, 23, 0, 0)
    tx = read_ingested(spark, out, "transactions").orderBy("tx_value").collect()
    assert [r["tx_hash"] for r in tx] == [SECOND_HASH, FIRST_HASH]
    assert tx[0]["tx_value"] == 4_999_990_000 and tx[1]["num_inputs"] == 1
    assert read_ingested(spark, out, "witnesses").count() == 1
    quarantined = {r["path"][-10:]: r["reason"] for r in read_ingested(spark, out, "quarantine").collect()}
    assert set(quarantined) == {"blk101.dat", "blk102.dat", "blk103.dat"}
    assert quarantined["blk101.dat"] == "empty file"
    # A rerun finds nothing new and adds nothing.
    ingest_archive(files, out)
    assert read_ingested(spark, out, "transactions").count() == 2
    assert read_ingested(spark, out, "quarantine").count() == 3

    audit = {r["path"][-10:]: (r["status"], r["copies"]) for r in
             B.audit(files, B.decode_blocks(B.scan_raw_blocks(files))).collect()}
    assert audit == {"blk100.dat": ("ok", 2), "blk101.dat": ("empty", 1),
                     "blk102.dat": ("malformed", 1), "blk103.dat": ("malformed", 1)}

    ins = read_ingested(spark, out, "inputs")
    outs = read_ingested(spark, out, "outputs")
    flows = ledger.attribute_flows(read_ingested(spark, out, "transactions"), ins, outs)
    assert sorted(r["value"] for r in flows.collect()) == [1_999_990_000.0, 3_000_000_000.0]


def test_one_block_under_two_paths_gives_one_row_per_file(spark, tmp_path):
    out = str(tmp_path / "ingest")
    ingest_archive(_files(spark, [("a/blk1.dat", BLOCK_HEX), ("b/blk1.dat", BLOCK_HEX)]), out)
    assert sorted(r["path"] for r in read_ingested(spark, out, "blocks").collect()) == ["a/blk1.dat", "b/blk1.dat"]
    assert read_ingested(spark, out, "transactions").count() == 2


def test_only_wanted_tables_are_written_and_bodies_stay_in_place(spark, tmp_path):
    files = _files(spark, [("a/blk1.dat", BLOCK_HEX), ("a/blk1.dat", BLOCK_HEX), ("a/blk2.dat", "zz"), ("a/blk2.dat", "zz")])
    out = tmp_path / "ingest"
    ingest_archive(files, str(out), ("inputs",))
    assert {p.name for p in out.iterdir()} == {"blocks", "quarantine", "inputs"}
    assert [read_ingested(spark, str(out), t).count() for t in ("blocks", "quarantine", "inputs")] == [1, 1, 2]
    plan = B.decode_blocks(B.landed_bodies(files))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_an_impossible_output_value_is_unknown_and_the_block_stays():
    changed = BLOCK_HEX.replace("00f2052a01000000", "00000000000000f0")  # made up: 2^63 and more
    block = decode_block(bytes.fromhex(changed))
    assert [o["value"] for o in block["txs"][0]["outputs"]] == [None] and block["tx_count"] == 2


def test_three_byte_count_for_253_bytes():
    # A made-up coinbase whose single output script is 253 bytes long, so its length is
    # written as fd followed by two bytes.
    script = "6a" + "ab" * 252
    tx = ("01000000" + "01" + "00" * 32 + "ffffffff" + "0151" + "ffffffff"
          + "01" + "0100000000000000" + "fdfd00" + script + "00000000")
    block = decode_block(bytes.fromhex(HEADER + "01" + tx))
    out = block["txs"][0]["outputs"][0]
    assert len(out["script"]) == 253 and out["value"] == 1
    with pytest.raises(MalformedBlock):
        decode_block(bytes.fromhex(HEADER + "01" + tx[:-20]))


def test_audit_matches_plain_python_on_odd_archive(spark, data_root):
    import pyarrow.parquet as pq

    from ledgerlens.plans.ingest_jobs import block_file_audit

    folder = str(data_root / "odd")
    rows = pq.read_table(f"{folder}/block_files.parquet").to_pylist()
    expected = {}
    for r in rows:
        body = r["body"].rstrip(" \t\r\n").lower()
        if not body:
            status = "empty"
        else:
            try:
                decode_block(bytes.fromhex(body))
                status = "ok"
            except (ValueError, MalformedBlock):
                status = "malformed"
        copies = expected.get(r["path"], (None, 0))[1] + 1
        expected[r["path"]] = (status, copies)
    got = {r["path"]: (r["status"], r["copies"]) for r in block_file_audit(spark, folder).collect()}
    assert got == expected
