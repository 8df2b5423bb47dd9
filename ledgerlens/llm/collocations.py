"""Phrases whose words stand together more often than chance, per language.

Counts live in sorted streams, not in hash tables (Heafield, Pouzyrevsky, Clark and Koehn, "Scalable
Modified Kneser-Ney Language Model Estimation", 2013). Every word position gives one record, the window
of up to five words that starts there. In sorted order all windows that begin with a phrase lie side by
side, so one pass over the stream counts the phrases of every length. The frequent ones then form two
streams: in prefix order a phrase follows its own beginnings and precedes its longer continuations, in
suffix order the same holds for its endings. Walking both and merging them phrase by phrase gives the
left, right and extension counts that scores need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import Texts, chunks, mix, substring_hashes
from ledgerlens.session import materialize, ship_package

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
UNDETERMINED = "und"

# Windows are bytes whose order is that of their word lists: the separator is below every byte of a
# word, and what ends a window, before its language, is below the separator. Control characters that
# stood below it move to bytes that UTF-8 never uses.
SEPARATOR, END = 9, 0
_ENCODE = np.arange(256, dtype=np.uint8)
_ENCODE[:9] = np.arange(0xF5, 0xFE)
_DECODE = np.arange(256, dtype=np.uint8)
_DECODE[0xF5:0xFE] = np.arange(9)
_ENDS_PIECE = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_SPACE = np.isin(np.arange(256), [32, 9]) | _ENDS_PIECE

# Sorted records are counted in portions of about this many bytes, and windows leave in blocks of so many.
PORTION_BYTES = 2 << 20
BLOCK_ROWS = 1 << 15

# The sorted stream is dealt into ranges at records seen in about this many documents. Where it is cut
# steers only how even the ranges are, never a count.
SAMPLED_DOCUMENTS = 1000
SAMPLED_STEP = 16


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """data[start:start + length] of every slice, one after another."""
    at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    at += np.arange(len(at))
    return data[at]


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each followed by a separator, and the windows as start, end and text."""
    data = texts.lower().data
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts.offsets] = True
    word = ~_SPACE[data]
    starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))
    ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False])))) + 1
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    piece = np.cumsum(_ENDS_PIECE[data])[starts] + text
    lengths = ends - starts + 1
    spaced = _slices(np.append(_ENCODE[data], np.uint8(0)), starts, lengths)
    stop = np.cumsum(lengths)
    spaced[stop - 1] = SEPARATOR
    last = np.minimum(np.arange(len(starts)) + LONGEST, np.searchsorted(piece, piece, side="right")) - 1
    return spaced, stop - lengths, stop[last] - 1, text


def _leading_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first 16 bytes of every slice, zeros behind its end; two 64-bit numbers in the order of the bytes."""
    at = np.arange(16)
    lead = np.append(data, np.zeros(16, np.uint8))[starts[:, None] + at]
    lead[at >= lengths[:, None]] = 0
    return lead.view(">u8").astype(np.uint64)


def count_windows(docs: DataFrame, cuts: np.ndarray) -> DataFrame:
    """(record, n, range): windows of the rows (text, lang), their language behind them.

    Equal windows of a portion of text make one row. Each portion leaves sorted by its leading bytes,
    so that sorting on the other side is mostly merging; ``cuts`` bound the ranges.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            spaced, starts, ends, text = _windows(texts)
            langs, lang = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
            tails = [bytes([END]) + _ENCODE[np.frombuffer(x.encode(), np.uint8)].tobytes() for x in langs]
            key = substring_hashes(spaced, starts, ends) ^ mix(lang[text].astype(np.uint64) + np.uint64(1))
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            lead = _leading_bytes(spaced, starts[at], ends[at] - starts[at])
            order = np.lexsort((lead[:, 1], lead[:, 0]))
            at, n = at[order], n[order]
            places = np.searchsorted(lead[order].astype(">u8").view("S16").ravel(), cuts)
            ranges = np.searchsorted(places, np.arange(len(at)), side="right").astype(np.int32)
            padded = np.append(spaced, np.zeros(max(map(len, tails)), np.uint8))
            for code, tail in enumerate(tails):
                own = np.flatnonzero(lang[text[at]] == code)
                for part in (own[i:i + BLOCK_ROWS] for i in range(0, len(own), BLOCK_ROWS)):
                    rows = at[part]
                    sizes = ends[rows] - starts[rows] + len(tail)
                    out, stops = _slices(padded, starts[rows], sizes), np.cumsum(sizes)
                    for i, byte in enumerate(tail):
                        out[stops - len(tail) + i] = byte
                    offsets = np.concatenate(([0], stops)).astype(np.int32)
                    records = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
                    yield pa.RecordBatch.from_arrays([records, pa.array(n[part].astype(np.int64)), pa.array(ranges[part])],
                                                     ["record", "n", "range"])

    return docs.select("text", F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang")).mapInArrow(
        convert, "record binary, n long, range int")


def _range_cuts(docs: DataFrame, ranges: int) -> np.ndarray:
    """Leading bytes of records that cut the sorted stream into about equal ranges."""
    sampled = docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(docs.count(), 1)), seed=1)
    leads = (count_windows(sampled, np.zeros(0, "S16")).filter(F.xxhash64("record") % SAMPLED_STEP == 0)
             .select(F.substring("record", 1, 16).alias("lead")).toArrow()["lead"].to_pylist())
    # As in the stream, only the window counts, not the language behind it.
    found = np.sort(np.array([bytes(x).split(bytes([END]))[0] for x in leads], "S16"))
    return np.unique(found[np.arange(1, ranges) * len(found) // ranges]) if len(found) else found


def _portions(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, offsets and counts of about ``limit`` bytes of records at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield _unpacked(held)
            held, size = [], 0
    if held:
        yield _unpacked(held)


def _unpacked(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    records = table["record"].cast(pa.large_binary()).combine_chunks()
    _, offsets, data = records.buffers()
    at = np.frombuffer(offsets, np.int64)[records.offset:records.offset + len(records) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0], table["n"].to_numpy()


def count_sorted(data: np.ndarray, offsets: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[str, list[str], int]]:
    """Counts of the phrases that begin sorted records, as (lang, words, count); no words: all windows.

    A phrase below ``least`` is left out only if all its records are here: in sorted order, others can
    lie beyond this portion only for what the first or last record of a language begins with.
    """
    starts, ends = offsets[:-1], np.flatnonzero(data == END)
    breaks = np.flatnonzero(data == SEPARATOR)
    first = np.searchsorted(breaks, starts)
    count = np.searchsorted(breaks, ends) - first + 1
    # Where the first, second, ... word of a record ends, and in the last column its language.
    stops = np.column_stack([np.where(count > size, np.append(breaks, 0)[np.minimum(first + size - 1, len(breaks))], ends)
                             for size in range(1, LONGEST + 1)] + [offsets[1:]])
    begins = np.repeat(starts[:, None], LONGEST + 1, axis=1)
    begins[:, -1] = ends
    keys = substring_hashes(data, begins.ravel(), stops.ravel()).reshape(stops.shape)
    lang, found = pd.factorize(keys[:, -1])
    by_lang = np.argsort(lang.astype(np.int32), kind="stable")
    bounds = np.searchsorted(lang[by_lang], np.arange(len(found) + 1))
    for rows in (by_lang[a:b] for a, b in zip(bounds[:-1], bounds[1:])):
        name = _decoded(data[ends[rows[0]] + 1:offsets[rows[0] + 1]])
        yield name, [], int(n[rows].sum())
        for size in range(LONGEST):
            long = rows[count[rows] > size]
            if not len(long):
                break
            key = keys[long, size]
            begin = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            total = np.add.reduceat(n[long], begin)
            keep = total >= least
            keep[0] |= long[0] == rows[0]
            keep[-1] |= long[-1] == rows[-1]
            for i, f in zip(long[begin[keep]].tolist(), total[keep].tolist()):
                yield name, _decoded(data[starts[i]:stops[i, size]]).split("\t"), f


def _decoded(data: np.ndarray) -> str:
    return _DECODE[data].tobytes().decode()


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, portion: int = PORTION_BYTES) -> DataFrame:
    """(lang, words, f): phrases of one to five words found ``least`` times, and per language all
    word occurrences under an empty list."""
    schema = "lang string, words array<string>, f long"

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, n in _portions(batches, portion):
            if len(n):
                rows = list(count_sorted(data, offsets, n, least))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.list_(pa.string())),
                     pa.array([r[2] for r in rows], pa.int64())], ["lang", "words", "f"])

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (count_windows(docs, _range_cuts(docs, ranges)).repartitionById(ranges, "range")
             .sortWithinPartitions("record").select("record", "n").mapInArrow(convert, schema))
    return (parts.groupBy("lang", "words").agg(F.sum("f").alias("f"))
            .filter((F.col("f") >= least) | (F.size("words") == 0)))


def _walk(phrases: DataFrame, in_order: Column) -> DataFrame:
    """(lang, words, f, parts, covered) for every phrase, from one pass in the order of ``in_order``.

    ``parts`` counts what the ordered word list begins with, shortest first; ``covered`` tells whether a
    phrase longer by one word is just as frequent. Phrases are dealt by language and first ordered word.
    A hundredth of that word's occurrences bounds how many a task holds, and it holds five at a time.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[list] = []   # lang, ordered words, words, f, covered: each begins the next

        def left(depth: int) -> Iterator[tuple]:
            while len(path) > depth:
                lang, _, words, f, covered = path[-1]
                yield lang, words, f, [p[3] for p in path[:-1]], covered
                path.pop()

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                              ["lang", "words", "f", "parts", "covered"])

        for batch in batches:
            done = []
            for lang, key, words, f in zip(*(batch.column(c).to_pylist() for c in ("lang", "key", "words", "f"))):
                depth = len(key) - 1
                # All beginnings of a frequent phrase are frequent, so each of them is on the path.
                while depth and not (len(path) >= depth and path[depth - 1][:2] == [lang, key[:depth]]):
                    depth -= 1
                done.extend(left(depth))
                if path and path[-1][3] == f:
                    path[-1][4] = True
                path.append([lang, key, words, f, False])
            yield packed(done)
        yield packed(list(left(0)))

    keyed = phrases.select("lang", in_order.alias("key"), "words", "f")
    return (keyed.repartition("lang", F.col("key")[0]).sortWithinPartitions("lang", "key")
            .mapInArrow(convert, "lang string, words array<string>, f long, parts array<long>, covered boolean"))


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Texts (null: empty) are lower-cased (A to Z), end a piece at . , ; : ! ? and line breaks, and phrases
    of two to five words are counted inside pieces. A phrase found a times whose cut leaves parts found
    l and r times, among n words, scores floor(1000 * a * n / (l * r)); its weakest cut counts, the
    first of equal ones. Phrases that only occur inside a longer one are dropped. Null languages form 'und'.
    Repeated rows count as often as they stand there; columns besides text and lang play no part.
    """
    ship_package(docs.sparkSession)
    counts = materialize(phrase_counts(docs, least), "phrase_counts")
    phrases = counts.filter(F.size("words") > 0)
    by_prefix = _walk(phrases, F.col("words")).select("lang", "words", F.col("f").alias("a"), F.col("parts").alias("lefts"),
                                                      F.col("covered").alias("goes_on"))
    by_suffix = _walk(phrases, F.reverse("words")).select("lang", "words", F.col("parts").alias("rights"), "covered")
    totals = counts.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    both = (by_prefix.filter((F.size("words") > 1) & ~F.col("goes_on"))
            .join(by_suffix.filter((F.size("words") > 1) & ~F.col("covered")), ["lang", "words"]).join(totals, "lang"))

    def cut(left: Column, k: Column) -> Column:
        right = F.col("rights")[F.size("words") - 2 - k]
        exact = "decimal(19,0)"
        gain = F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * F.col("n").cast(exact)
        return F.struct(F.call_function("div", gain, left.cast(exact) * right.cast(exact)).alias("score"),
                        k.alias("k"), left.alias("l"), right.alias("r"))

    weakest = F.array_min(F.transform("lefts", cut))
    scored = both.withColumn("cut", weakest).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
