"""Remove text that repeats: every byte of a 100-byte string that also starts earlier.

Equal strings meet in one bucket, where each bucket's share is sorted and neighbours are compared. They
are ordered by place, so all but the first of each run of neighbours repeat an earlier one. Buckets
are chosen by hash: of a string's smallest seed, and of the whole string where a seed fills several.

Sorting a suffix for every byte would multiply the corpus, so strings are settled in runs first.
The smallest hash among the 32-byte seeds of a string is the same wherever the string stands.
Neighbouring strings with the same smallest seed form a run. Runs are sorted by seed and content:

* a run whose seed occurs nowhere else cannot repeat anything;
* a run equal to an earlier run repeats it as a whole;
* only strings of other runs, near the ends of repeated passages, are sorted one by one, first
  among the runs of one seed and, where a seed spans several buckets, over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.runs import group_starts
from ledgerlens.llm.tables import stored_by
from ledgerlens.llm.textbytes import Texts, chunks, substring_hashes
from ledgerlens.session import materialize, ship_package

LENGTH = 100
SEED = 32
_WORDS = -(-LENGTH // 8)


def string_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """(text, start, count, seed, content) of the runs of strings with the same smallest seed.

    A run covers the strings that start at start .. start + count - 1 within its text; content
    is a hash of all bytes they cover.
    """
    total, span = len(texts.data), LENGTH - SEED + 1
    if total < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(total - SEED + 1)
    seeds = substring_hashes(texts.data, at, at + SEED)
    least, width = seeds, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    # Strings lie within one text; a text's first string begins a run.
    begins = np.repeat(texts.offsets[:-1], np.diff(texts.offsets))[:len(least)]
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:len(least)]
    place = np.arange(len(least))
    inside = place + LENGTH <= ends
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (seeds[:len(least) - 1] == least[:-1])))
    new |= place == begins
    starts = np.flatnonzero(new & inside)
    # A run ends before the next one, or with the last string of its text.
    last = np.minimum(np.append(starts[1:], total), ends[starts] - LENGTH + 1)
    content = substring_hashes(texts.data, starts, last + LENGTH - 1)
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    return text, starts - texts.offsets[text], last - starts, least[starts], content


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Order of the rows of a 2-d array: sort by the first column, then only ties by the next."""
    order = np.argsort(keys[:, 0], kind="stable")
    group = np.cumsum(np.concatenate(([0], keys[order[1:], 0] != keys[order[:-1], 0])))
    for column in range(1, keys.shape[1]):
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.concatenate(([False], same)) | np.concatenate((same, [False])))
        if not len(tied):
            break
        value = keys[order[tied], column]
        inner = np.lexsort((value, group[tied]))
        order[tied] = order[tied][inner]
        value = value[inner]
        differs = np.zeros(len(order), dtype=np.int64)
        differs[tied[1:]] = (value[1:] != value[:-1]) & (group[tied[1:]] == group[tied[:-1]])
        group = group + np.cumsum(differs)
    return order


def _runs(docs: DataFrame) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            text, start, count, seed, content = string_runs(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed.view(np.int64)), pa.array(content.view(np.int64)),
                 batch.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32))], ["seed", "content", "doc_id", "start", "count"])

    return docs.mapInArrow(emit, "seed long, content long, doc_id long, start int, count int")


def _settled_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, seed, start, count, repeats): runs that repeat an earlier one, or are still open."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        seed, content, doc, start = (table[c].to_numpy() for c in ("seed", "content", "doc_id", "start"))
        order = np.lexsort((start, doc, content, seed))
        seed, content = seed[order], content[order]
        same_seed = seed[1:] == seed[:-1]
        repeats = np.concatenate(([False], same_seed & (content[1:] == content[:-1])))
        # Seeds with several contents; those at the ends may go on in the next bucket.
        group = np.cumsum(np.concatenate(([0], ~same_seed)))
        mixed = np.bincount(group, ~repeats) > 1
        mixed[[0, -1]] = True
        keep = repeats | mixed[group]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc[order][keep], seed[keep], start[order][keep], table["count"].to_numpy()[order][keep],
                                   repeats[keep])], ["doc_id", "seed", "start", "count", "repeats"])

    return (_runs(docs).repartitionByRange(buckets, "seed", "content", "doc_id", "start")
            .mapInArrow(settle, "doc_id long, seed long, start int, count int, repeats boolean"))


def _open_runs(texts: DataFrame) -> DataFrame:
    """(seed, doc_id, start, covered) of the open runs, with the bytes that their strings cover."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in chunks(batches):
            raw, rows = part.data.tobytes(), []
            for at, doc, runs in zip(part.offsets.tolist(), *(batch.column(c).to_pylist() for c in ("doc_id", "open"))):
                rows += [(r["seed"], doc, r["start"], raw[at + r["start"]:at + r["start"] + r["count"] + LENGTH - 1])
                         for r in runs]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["seed", "doc_id", "start", "covered"])

    return texts.mapInArrow(emit, "seed long, doc_id long, start int, covered binary")


def _strings(covered: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The single strings (bytes as rows, doc_id, start) of some runs."""
    sizes = np.array([len(c) for c in covered])
    count, first = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    raw = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(covered), np.uint8), LENGTH)
    return raw[np.repeat(first, count) + inner], np.repeat(doc, count), np.repeat(start, count) + inner


def _sort_strings(raw: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, repeats): strings sorted by bytes, then place, and whether each equals the one before."""
    keys = np.zeros((len(raw), 8 * _WORDS), dtype=np.uint8)
    keys[:, :LENGTH] = raw
    place = np.stack([doc.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63), start.astype(np.uint64)], axis=1)
    keys = np.concatenate([keys.view(">u8").astype(np.uint64), place], axis=1)
    order = multikey_order(keys)
    equal = (keys[order[1:], :_WORDS] == keys[order[:-1], :_WORDS]).all(axis=1)
    return order, np.concatenate(([False], equal))


def _joined(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_id, start, count): neighbouring strings of a text as one run."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))[:len(doc)])
    return doc[first], start[first], np.diff(np.append(first, len(doc)))


def _compared_runs(runs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, start, count, bucket, packed): repeating strings of open runs.

    Rows with ``packed`` hold strings that repeat nothing in this bucket, but whose seed may go on
    in another one. They are packed by the bucket in which equal strings meet.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("seed", "doc_id", "start")])
        starts = group_starts(table["seed"].to_numpy())
        # Whole seeds at a time, about 2,000 runs; the first and the last seed on their own.
        cuts, at = [0, starts[1]], starts[1]
        for cut in starts[2:]:
            if cut - at >= 2000 or cut >= starts[-2]:
                cuts.append(cut)
                at = cut
        for a, b in zip(cuts[:-1], cuts[1:]):
            inner = 0 < a and b < table.num_rows
            for lo in range(a, b, b - a if inner else 2000):
                part = table.slice(lo, (b if inner else min(b, lo + 2000)) - lo)
                raw, doc, start = _strings(part["covered"].to_pylist(), part["doc_id"].to_numpy(), part["start"].to_numpy())
                order, repeats = _sort_strings(raw, doc, start)
                found, first, count = _joined(doc[order[repeats]], start[order[repeats]])
                firsts = order[:0] if inner else order[~repeats]
                rows = np.concatenate([raw[firsts], np.stack([doc[firsts], start[firsts]], axis=1).astype(np.int64)
                                       .view(np.uint8).reshape(-1, 16)], axis=1)
                flat = np.ascontiguousarray(raw[firsts]).reshape(-1)
                at = np.arange(len(firsts)) * LENGTH
                target = (substring_hashes(flat, at, at + LENGTH) % np.uint64(buckets)).astype(np.int32)
                rows = rows[np.argsort(target, kind="stable")]
                targets, sizes = np.unique(target, return_counts=True)
                ends = np.cumsum(sizes)
                packed = [rows[e - n:e].tobytes() for e, n in zip(ends, sizes)]
                more = len(packed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(found, np.zeros(more, np.int64))),
                     pa.array(np.append(first, np.zeros(more)).astype(np.int32)),
                     pa.array(np.append(count, np.zeros(more)).astype(np.int32)),
                     pa.array(np.append(np.zeros(len(found)), targets).astype(np.int32)),
                     pa.array([None] * len(found) + packed, pa.binary())],
                    ["doc_id", "start", "count", "bucket", "packed"])

    return (runs.repartitionByRange(buckets, "seed", "doc_id", "start")
            .mapInArrow(compare, "doc_id long, start int, count int, bucket int, packed binary"))


def _repeated_strings(open_runs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, start, count) of the strings in open runs that also start earlier.

    A seed that spans several buckets is compared across their boundaries last: each bucket
    passes on one copy of each of its strings, so a frequent string arrives once per bucket.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [value for b in batches for value in b.column("packed").to_pylist()]
        if packed:
            rows = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, LENGTH + 16)
            doc, start = np.ascontiguousarray(rows[:, LENGTH:]).view(np.int64).T
            order, repeats = _sort_strings(rows[:, :LENGTH], doc, start)
            found, first, count = _joined(doc[order[repeats]], start[order[repeats]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["doc_id", "start", "count"])

    compared = materialize(_compared_runs(open_runs, buckets), "repeat_runs")
    across = (compared.filter("packed is not null").select("bucket", "packed").repartition(buckets, "bucket")
              .mapInArrow(compare, "doc_id long, start int, count int"))
    return compared.filter("packed is null").select("doc_id", "start", "count").unionByName(across)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, kept) for documents with repeated text.

    ``spans`` are the maximal removed runs of UTF-8 bytes (start, end exclusive) and ``kept`` the
    remaining bytes. The order of places is by doc_id, an integer that identifies a document, then by
    start. Texts that are null, shorter than 100 bytes or without repeats have no row, nor have
    documents without a doc_id. A bucket holds the rows divided by spark.sql.shuffle.partitions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = _settled_runs(docs.filter(F.octet_length("text") >= LENGTH), buckets)
    run = F.struct("seed", "start", "count")
    per_doc = runs.groupBy("doc_id").agg(F.collect_list(F.when(F.col("repeats"), run)).alias("whole"),
                                         F.collect_list(F.when(~F.col("repeats"), run)).alias("open"))
    texts = stored_by(docs.join(per_doc, "doc_id"), "doc_id", "repeat_texts")
    strings = _repeated_strings(_open_runs(texts.filter(F.size("open") > 0)), buckets)
    single = strings.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("single"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in chunks(batches):
            doc, spans, kept = [], [], []
            for i, (key, whole, single) in enumerate(zip(*(batch.column(c).to_pylist()
                                                           for c in ("doc_id", "whole", "single")))):
                text = part.data[part.offsets[i]:part.offsets[i + 1]]
                depth = np.zeros(len(text) + 1, dtype=np.int64)
                runs = whole + (single or [])
                np.add.at(depth, [r["start"] for r in runs], 1)
                np.add.at(depth, [r["start"] + r["count"] + LENGTH - 1 for r in runs], -1)
                gone = np.cumsum(depth)[:-1] > 0
                if gone.any():
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).tolist()
                    doc.append(key)
                    spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])

    return (texts.select("doc_id", "text", "whole").join(single, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, spans array<struct<start:long,end:long>>, kept binary"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated text takes from every document, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    changed = remove_repeats(docs).select("doc_id", length.alias("removed"), F.size("spans").cast("long").alias("spans"),
                                          F.sha2("kept", 256).alias("digest"))
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
            .join(changed, "doc_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("spans", F.lit(0)).alias("n_spans"), F.coalesce("digest", "whole").alias("kept_sha256")))
