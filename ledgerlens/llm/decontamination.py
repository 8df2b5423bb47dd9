"""Find documents that contain benchmark passages, paraphrased ones included.

Benchmark passages and windows of documents are compared in a latent space: term weights are
TF-IDF with document frequencies of the whole corpus, and a randomised singular value
decomposition of the benchmark's term matrix gives the axes (Halko, Martinsson and Tropp,
"Finding Structure with Randomness", 2011). Windows whose cosine with a passage is high are then
checked word by word: the longest common subsequence must cover most of the passage, or a good
part of it together with the passage's ending, which holds the answer.

A passage much shorter than a window, or one of a benchmark with more topics than axes, can lie far
from the window that holds it. So every place that shares SHINGLE successive words with a passage is
checked too, and no word-for-word copy depends on the latent space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import Texts, chunks, mix, substring_hashes, words_of
from ledgerlens.session import ship_package

TERMS = 1 << 15
RANK = 256
# Documents are read in steps of STEP words; a window is two steps.
STEP = 24
LEAST_COSINE = 0.65
LEAST_SHARE, PARAPHRASE_SHARE = 0.7, 0.5
ANSWER_WORDS = 5
# Shorter passages must stand in a document word for word.
LEAST_WORDS = 8
SHINGLE = 4
_FILTER = np.uint64((1 << 22) - 1)
ITEMS_AT_ONCE = 4000


def _hashed_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): word hashes of lower-cased texts, and where each text's words begin."""
    low = texts.lower()
    words = words_of(low)
    return substring_hashes(low.data, words.starts, words.ends), words.first


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TERMS)).astype(np.int64)


def _shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the last places have none."""
    n = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = mix(rolled + hashes[k:k + n])
    return rolled


def _blocks(values: np.ndarray, size: int) -> pa.RecordBatch:
    """An array of doubles as rows (block, part) of ``size`` values each."""
    parts = [values[at:at + size].tobytes() for at in range(0, len(values), size)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(parts, pa.binary())], ["block", "part"])


def _summed(parts: DataFrame, length: int, size: int) -> np.ndarray:
    """Sum of all arrays that were emitted as blocks; the driver takes in one partition at a time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("part")):
                value = np.frombuffer(part.as_buffer(), dtype=np.float64)
                before = sums.get(block, value[:0])
                sums[block] = before + value if len(before) and len(value) else value if len(value) else before
        for block, value in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([value.tobytes()], pa.binary())], ["block", "part"])

    total, seen, blocks = np.zeros(length), 0, -(-length // size)
    # An empty part for each block makes sure that it arrives, also if no array was emitted.
    empty = parts.sparkSession.range(blocks).select(F.col("id").alias("block"), F.lit(b"").alias("part"))
    summed = parts.unionByName(empty).repartition(8, "block").mapInArrow(add, "block long, part binary")
    for row in summed.toLocalIterator():
        if row.part:
            total[row.block * size:(row.block + 1) * size] = np.frombuffer(row.part, dtype=np.float64)
        seen += 1
    if seen != blocks:
        raise RuntimeError(f"only {seen} of {blocks} blocks reached the driver")
    return total


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Logarithm of (documents + 1) / (documents with the term + 1), over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 1)
        for _, texts in chunks(batches):
            hashes, first = _hashed_words(texts)
            doc = np.repeat(np.arange(len(texts)), np.diff(first))
            total[:TERMS] += np.bincount(np.unique(doc * TERMS + _terms(hashes)) % TERMS, minlength=TERMS)
            total[TERMS] += len(texts)
        yield _blocks(total, TERMS + 1)

    total = _summed(docs.select("text").mapInArrow(count, "block long, part binary"), TERMS + 1, TERMS + 1)
    return np.log((total[TERMS] + 1) / (total[:TERMS] + 1))


def latent_axes(passages: DataFrame, weights: np.ndarray, terms: np.ndarray, rank: int = RANK, seed: int = 2) -> np.ndarray:
    """len(terms) x rank matrix of the leading right singular vectors of the TF-IDF passages.

    ``terms`` are the sorted terms that occur in the passages; all others lie at the origin. One pass over
    the passages multiplies their Gram matrix C with a random matrix R. With Y = C R, the eigenvectors of C
    follow from Y (R' Y)^-1 Y'.
    """
    used = rank + 16
    size = len(terms) * used

    def drawn() -> np.ndarray:
        return np.random.default_rng(seed).normal(size=(len(terms), used))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, total = drawn(), np.zeros((len(terms), used))
        for _, texts in chunks(batches):
            hashes, first = _hashed_words(texts)
            for a, b in zip(first[:-1], first[1:]):
                term, n = np.unique(_terms(hashes[a:b]), return_counts=True)
                row = n * weights[term]
                row = row / max(np.linalg.norm(row), 1e-9)
                at = np.searchsorted(terms, term)
                total[at] += np.outer(row, row @ random[at])
        yield _blocks(total.ravel(), 512 * used)

    y = _summed(passages.select("text").mapInArrow(multiply, "block long, part binary"), size, 512 * used)
    y = y.reshape(len(terms), used)
    product = drawn().T @ y
    values, vectors = np.linalg.eigh((product + product.T) / 2)
    good = values > max(values.max(), 0) * 1e-9 + 1e-12
    if not good.any():
        return np.zeros((len(terms), 1), dtype=np.float32)
    # With Z = Y V / sqrt(values), the axes are the left singular vectors of Z, read off the small Z' Z.
    z = y @ (vectors[:, good] / np.sqrt(values[good]))
    squares, turn = np.linalg.eigh(z.T @ z)
    squares, turn = squares[::-1][:rank], turn[:, ::-1][:, :rank]
    kept = squares > 1e-12
    return (z @ (turn[:, kept] / np.sqrt(squares[kept]))).astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit operations on whole rows (Hyyrö, 2004)."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        match = row & places.get(x, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _confirmed(item: list[int], words: list[int]) -> float | None:
    if len(item) < LEAST_WORDS:
        return 1.0 if any(words[i:i + len(item)] == item for i in range(len(words) - len(item) + 1)) else None
    share = common_subsequence(item, words) / len(item)
    if share >= LEAST_SHARE:
        return share
    answer = item[-ANSWER_WORDS:]
    told = any(words[i:i + len(answer)] == answer for i in range(len(words) - len(answer) + 1))
    return share if share >= PARAPHRASE_SHARE and told else None


class ShingleIndex:
    """Where each run of ``size`` words of the passages stands."""

    def __init__(self, items: list[tuple[int, list[int]]], size: int):
        self.size = size
        parts = [_shingles(np.array(words, dtype=np.uint64), size) if min(len(words), SHINGLE) == size
                 else np.zeros(0, np.uint64) for _, words in items]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(p) for p in parts])[order]
        self.offset = np.concatenate([np.arange(len(p)) for p in parts])[order]
        self.maybe = np.zeros(int(_FILTER) + 1, dtype=bool)
        self.maybe[self.keys & _FILTER] = True

    def places(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct rows (text, item, start): a passage that began at word ``start`` would share a run there."""
        found = _shingles(hashes, self.size)
        at = np.flatnonzero(self.maybe[found & _FILTER])
        text = np.searchsorted(first, at, "right") - 1
        inside = at + self.size <= first[text + 1]
        at, text = at[inside], text[inside]
        lo, hi = (np.searchsorted(self.keys, found[at], side) for side in ("left", "right"))
        n = hi - lo
        entry = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.unique(np.stack([np.repeat(text, n), self.item[entry], np.repeat(at, n) - self.offset[entry]], axis=1), axis=0)


def _matches(docs: DataFrame, items: list[tuple[int, list[int]]], axes: np.ndarray, terms: np.ndarray,
             weights: np.ndarray) -> DataFrame:
    # Row 0 is the origin, where all terms lie that no passage has.
    scaled = np.concatenate([np.zeros_like(axes[:1]), axes * weights[terms][:, None].astype(np.float32)])
    row = np.zeros(TERMS, dtype=np.int32)
    row[terms] = np.arange(1, len(terms) + 1)
    latent = np.stack([scaled[row[_terms(np.array(words, dtype=np.uint64))]].sum(axis=0) for _, words in items])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    # Passages shorter than a shingle are looked up by runs of their own length.
    lengths = sorted({min(len(words), SHINGLE) for _, words in items})
    shared = docs.sparkSession.sparkContext.broadcast((items, scaled, row, latent, [ShingleIndex(items, n) for n in lengths]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, scaled, row, latent, indexes = shared.value
        for batch, texts in chunks(batches):
            hashes, first = _hashed_words(texts)
            # Steps of every text, and the latent sums of the words in them.
            steps = -(-np.diff(first) // STEP)
            step_first = np.concatenate(([0], np.cumsum(steps)))
            doc = np.repeat(np.arange(len(texts)), np.diff(first))
            step = step_first[doc] + (np.arange(len(hashes)) - first[doc]) // STEP
            rows = np.zeros((step_first[-1] + 1, STEP), dtype=np.int32)
            rows[step, (np.arange(len(hashes)) - first[doc]) % STEP] = row[_terms(hashes)]
            sums = scaled[rows[:, 0]]
            for k in range(1, STEP):
                sums += scaled[rows[:, k]]
            window = sums[:-1].copy()
            last = np.zeros(len(window), dtype=bool)
            last[step_first[1:][steps > 0] - 1] = True
            window[~last] += sums[1:][~last]
            window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)
            best: dict[tuple[int, int], float] = {}
            for s, i in zip(*np.nonzero(window @ latent.T >= LEAST_COSINE)):
                d = int(np.searchsorted(step_first, s, "right")) - 1
                words = items[i][1]
                start = first[d] + (s - step_first[d]) * STEP
                around = hashes[max(first[d], start - len(words)):min(first[d + 1], start + 2 * STEP + len(words))]
                share = _confirmed(words, around.tolist())
                if share is not None:
                    best[d, i] = max(best.get((d, i), 0.0), share)
            for d, i, start in (place for index in indexes for place in index.places(hashes, first).tolist()):
                words = items[i][1]
                if best.get((d, i), 0.0) < 1:
                    # Room for words that were put in between.
                    room = len(words) // 2
                    around = hashes[max(first[d], start - room):min(first[d + 1], start + len(words) + room)]
                    share = _confirmed(words, around.tolist())
                    if share is not None:
                        best[d, i] = max(best.get((d, i), 0.0), share)
            found = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([d for d, _ in found], pa.int64())),
                 pa.array([items[i][0] for _, i in found], pa.int64()), pa.array([best[k] for k in found], pa.float64())],
                ["doc_id", "item_id", "share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, item_id long, share double")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): documents that hold a benchmark passage, and how much of it.

    ``share`` is the part of the passage's words found in order. Null and empty texts match
    nothing; passages of fewer than LEAST_WORDS words match word for word only. Rows that share a doc_id are
    each searched. The benchmark is a set of queries: its passages are broadcast ITEMS_AT_ONCE at a time,
    each time against all documents.
    """
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            hashes, first = _hashed_words(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64))],
                ["item_id", "words"])

    passages = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    items = [(row.item_id, np.array(row.words).astype(np.int64).view(np.uint64).tolist())
             for row in passages.mapInArrow(read, "item_id long, words array<long>").toLocalIterator()
             if row.words]
    if not items:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("share")).filter("false")
    weights = inverse_frequencies(docs)
    terms = np.unique(np.concatenate([_terms(np.array(words, dtype=np.uint64)) for _, words in items]))
    axes = latent_axes(passages, weights, terms)
    return reduce(DataFrame.unionByName, [_matches(docs, items[at:at + ITEMS_AT_ONCE], axes, terms, weights)
                                          for at in range(0, len(items), ITEMS_AT_ONCE)])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark passages."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                                  spark.read.parquet(f"{folder}/benchmark.parquet"))
