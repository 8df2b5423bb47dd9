"""Sources and sinks: ledger exports, transaction CSV and raw price files round-trip."""

from __future__ import annotations

from datetime import datetime

from ledgerlens.operators import prices
from ledgerlens.sources import exports, price_files


def test_transactions_csv_round_trip_keeps_first_row_and_large_values(spark, tmp_path):
    rows = [("a", 5_000_000_000, datetime(2021, 11, 28, 23, 0), 1, 1),
            ("b", 2**40, datetime(2021, 11, 29, 0, 5, 7), 3, 2)]
    df = spark.createDataFrame(rows, "tx_hash string, tx_value long, ts timestamp, "
                                     "num_inputs long, num_outputs long")
    path = str(tmp_path / "tx")
    exports.write_ledger(df, path, fmt="csv")
    back = exports.read_transactions_csv(spark, path).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_flow_csv_keeps_address_text_exactly(spark, tmp_path):
    texts = [" a", "b ", "", None, 'say "x"', "c,d", "line\nbreak", "back\\slash", "\\"]
    flows = spark.createDataFrame([(t, "p", 1.5, str(i), datetime(2024, 1, 1)) for i, t in enumerate(texts)],
                                  "payer string, payee string, value double, tx_hash string, ts timestamp")
    path = str(tmp_path / "flows")
    exports.write_flows_csv(flows, path)
    back = {int(r["tx_hash"]): r["payer"] for r in exports.read_flows_csv(spark, path).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_flow_csv_of_one_task_spans_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "FLOWS_PER_FILE", 10)
    flows = spark.range(35).coalesce(1).selectExpr("'a' payer", "'b' payee", "1.5D value", "string(id) tx_hash",
                                                   "timestamp'2024-01-01' ts")
    exports.write_flows_csv(flows, str(tmp_path / "flows"))
    assert len(list((tmp_path / "flows").glob("part-*.csv"))) == 4
    assert exports.read_flows_csv(spark, str(tmp_path / "flows")).select("tx_hash").distinct().count() == 35


def test_ledger_parquet_by_day(spark, tmp_path):
    df = spark.createDataFrame([("a", datetime(2024, 1, 1, 5)), ("b", datetime(2024, 1, 2, 5))],
                               "tx_hash string, ts timestamp")
    path = tmp_path / "ledger"
    exports.write_ledger(df, str(path))
    assert sorted(p.name for p in path.iterdir() if p.name.startswith("day=")) == [
        "day=2024-01-01", "day=2024-01-02"]
    assert exports.read_by_day(spark, str(path)).count() == 2


def test_raw_price_file_with_crlf_and_rounded_epochs(spark, tmp_path):
    # Made-up bars in the raw export layout: CRLF line ends, no final newline, epoch
    # column rounded so it cannot order the bars; the date text must.
    text = ("Timestamp,Date,Symbol,Open,High,Low,Close,Volume\r\n"
            "1.63754E+12,2021-11-28 23:00:00,BTCUSD,1,2,0.5,120.5,10\r\n"
            "1.63754E+12,2021-11-28 22:00:00,BTCUSD,1,2,0.5,118.25,\r\n"
            "1.63754E+12,2021/11/28 21:00,BTCUSD,1,2,0.5,119.75,7")
    path = tmp_path / "bars.csv"
    path.write_bytes(text.encode())
    raw = price_files.read_price_files(spark, str(path))
    assert raw.count() == 3 and raw.filter("volume IS NULL").count() == 1
    table = prices.training_table(prices.parse_bars(raw)).orderBy("id").collect()
    assert [(r["id"], r["close"], r["future_price"]) for r in table] == [
        (1, 119.75, 118.25), (2, 118.25, 120.5)]
