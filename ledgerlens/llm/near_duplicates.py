"""Near-duplicate documents: an exact Jaccard join on sets of five-word shingles.

Shingles are hashed into groups, and a document is a point whose coordinates count its shingles
per group. The summed minima of two points' coordinates bound the size of the sets' intersection
from above, for single documents and for the boxes of an R-tree alike, so most pairs are ruled
out without their sets. Surviving pairs are verified on the texts, first on a quarter of the
shingles: group counts say little about long texts, which are the costly ones to move.

The tree is distributed by shared shingles. With shingles in one global order, two similar sets
share at least one of the first ``n - ceil(0.8 n) + 1`` shingles of each, so documents meet in the
block of every such shingle and no link is lost. Frequent shingles go last in that order; which
ones they are is read off a bounded sample and only affects the size of the blocks.

Equal sets count as one point. A first round links each point with one pivot per block, which
joins large groups of near copies without comparing all their members; the tree then compares
only points that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import uniform
from ledgerlens.llm.runs import group_starts, whole_groups
from ledgerlens.llm.tables import stored_by
from ledgerlens.llm.textbytes import Texts, chunks, mix, substring_hashes, words_of
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize, ship_package

SHINGLE = 5
PERCENT = 80
GROUPS = 256
LEAF = 16
ORDER_SAMPLE, ORDER_COPIES = 4000, 4
_HIGH = np.uint64(1 << 63)
PAIR = ["src", "dst", "left", "right"]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the sorted distinct shingles of text i stand at first[i] to first[i + 1] - 1.

    Letters A-Z are lower-cased. A text with fewer than five words has its whole word sequence
    as its only shingle; a text without words has none.
    """
    low = texts.lower()
    words = words_of(low)
    hashes = substring_hashes(low.data, words.starts, words.ends)
    padded = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    left = words.first[words.doc + 1] - np.arange(len(hashes))
    for k in range(SHINGLE):
        part = np.where(left > k, padded[k:k + len(hashes)], np.uint64(k))
        rolled = mix(rolled + part)
    first_word = np.arange(len(hashes)) == words.first[words.doc]
    keep = (left >= SHINGLE) | first_word
    rolled, doc = rolled[keep] >> np.uint64(1), words.doc[keep]
    at = np.searchsorted(doc, np.arange(len(texts) + 1))
    sets = [np.unique(rolled[a:b]) for a, b in zip(at[:-1], at[1:])]
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate(sets) if sets else rolled, first


def similar(a: int, b: int, common: int, percent: int = PERCENT) -> bool:
    return 100 * common >= percent * (a + b - common)


def _point_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One id per set: equal sets get equal ids."""
    sums = np.concatenate(([0], np.cumsum(mix(hashes + np.uint64(7)), dtype=np.uint64))).astype(np.uint64)
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def pack_counts(counts: np.ndarray) -> pa.Array:
    """One binary value per row: the lowest byte of every count, then the next ones.

    The higher bytes are zeros in all but very long texts, and in one run they compress to nothing
    when rows are shuffled or written.
    """
    planes = np.ascontiguousarray(counts, dtype="<i4").view(np.uint8).reshape(-1, GROUPS, 4).transpose(0, 2, 1)
    return pa.array([row.tobytes() for row in planes], pa.binary())


def unpack_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """(rows, GROUPS) counts from what ``pack_counts`` gave."""
    planes = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.uint8).reshape(-1, 4, GROUPS)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i4").reshape(-1, GROUPS)


def _points(docs: DataFrame) -> DataFrame:
    """(doc_id, n, point, counts): the set size, set id and shingle counts per group."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            hashes, first = shingle_sets(texts)
            doc = np.repeat(np.arange(len(texts)), np.diff(first))
            counts = np.bincount(doc * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64),
                                 minlength=len(texts) * GROUPS).astype(np.int32).reshape(-1, GROUPS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(_point_ids(hashes, first)),
                 pack_counts(counts)], ["doc_id", "n", "point", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, n long, point long, counts binary")


def _frequent(docs: DataFrame, total: int) -> np.ndarray:
    """Shingles that several documents of a sample of about ORDER_SAMPLE share."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(texts)[0].view(np.int64))], ["shingle"])

    sample = docs.filter(uniform(F.col("doc_id"), F.lit(3)) < ORDER_SAMPLE / max(total, 1))
    rows = (sample.select("text").mapInArrow(emit, "shingle long").groupBy("shingle").count()
            .filter(F.col("count") >= ORDER_COPIES).select("shingle").toArrow())
    return np.sort(rows["shingle"].to_numpy().astype(np.uint64))


def _blocks(docs: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """(block, point): each point in the blocks of its first shingles, where others are too."""
    last = docs.sparkSession.sparkContext.broadcast(frequent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = last.value
        for _, texts in chunks(batches):
            hashes, first = shingle_sets(texts)
            if len(late):
                at = np.minimum(np.searchsorted(late, hashes), len(late) - 1)
                hashes = np.where(late[at] == hashes, hashes | _HIGH, hashes)
            ids = _point_ids(hashes & ~_HIGH, first)
            sizes = np.diff(first)
            wanted = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
            parts = [np.sort(hashes[a:a + n])[:k] for a, n, k in zip(first, sizes, wanted)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(ids, wanted))], ["block", "point"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block, point = table["block"].to_numpy(), table["point"].to_numpy()
            new = np.concatenate(([True], (block[1:] != block[:-1]) | (point[1:] != point[:-1])))
            block, point = block[new], point[new]
            sizes = np.diff(group_starts(block))
            keep = np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(block[keep]), pa.array(point[keep])], ["block", "point"])

    return (docs.select("text").mapInArrow(emit, "block long, point long").repartition("block")
            .sortWithinPartitions("block", "point").mapInArrow(shared, "block long, point long"))


def _may_be_similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def tree_pairs(counts: np.ndarray, part: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points of different parts whose coordinates allow the asked similarity.

    Points are packed into an R-tree by halving along the widest coordinate. A pair of nodes is
    followed only if the summed minima of their upper corners allow a similar pair between them.
    """
    order, nodes = np.arange(len(counts)), []

    def pack(lo: int, hi: int) -> int:
        inside = counts[order[lo:hi]]
        children = ()
        if hi - lo > LEAF:
            axis = int(np.ptp(inside, axis=0).argmax())
            order[lo:hi] = order[lo:hi][np.argsort(inside[:, axis], kind="stable")]
            mid = (lo + hi) // 2
            children = (pack(lo, mid), pack(mid, hi))
        nodes.append((lo, hi, inside.max(axis=0), inside.sum(axis=1).min(), children))
        return len(nodes) - 1

    root = pack(0, len(counts))
    sizes, found = counts.sum(axis=1), []
    pairs = [(root, root)]
    while pairs:
        i, j = pairs.pop()
        lo1, hi1, top1, least1, below1 = nodes[i]
        lo2, hi2, top2, least2, below2 = nodes[j]
        if not _may_be_similar(np.minimum(top1, top2).sum(), least1, least2, percent):
            continue
        if below1 or below2:
            if i == j:
                a, b = below1
                pairs += [(a, a), (a, b), (b, b)]
            else:
                pairs += [(a, b) for a in below1 or (i,) for b in below2 or (j,)]
            continue
        a, b = order[lo1:hi1], order[lo2:hi2]
        common = np.minimum(counts[a][:, None], counts[b]).sum(axis=2)
        ok = _may_be_similar(common, sizes[a][:, None], sizes[b], percent) & (part[a][:, None] != part[b])
        x, y = np.nonzero(np.triu(ok, 1) if i == j else ok)
        found.append((a[x], b[y]))
    if not found:
        return order[:0], order[:0]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _pair_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["src", "dst"])


def _pivot_pairs(blocks: DataFrame) -> DataFrame:
    """Each point with its block's pivot, a member picked by hash."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block, point = table["block"].to_numpy(), table["point"].to_numpy()
            starts = group_starts(block)
            order = np.lexsort((mix(block.view(np.uint64) ^ point.view(np.uint64)), block))
            pivot = np.repeat(point[order][starts[:-1]], np.diff(starts))
            yield _pair_batch(pivot[pivot != point], point[pivot != point])

    # One block in four is enough to join groups of near copies.
    return (blocks.filter(F.col("block").bitwiseAND(F.lit(3)) == 0).repartition("block").sortWithinPartitions("block")
            .mapInArrow(emit, "src long, dst long").distinct())


def _tree_candidates(blocks: DataFrame, points: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs from the R-trees of all blocks that still hold unconnected points."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            starts = group_starts(table["block"].to_numpy())
            point, part = table["point"].to_numpy(), table["part"].to_numpy()
            counts = unpack_counts(table["counts"])
            sizes, seen = counts.sum(axis=1), []
            small = np.repeat(np.diff(starts) <= LEAF, np.diff(starts))
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            for step in range(1, LEAF):
                a = np.flatnonzero(small[:-step] & (group[step:] == group[:-step]) & (part[step:] != part[:-step]))
                common = np.minimum(counts[a], counts[a + step]).sum(axis=1)
                a = a[_may_be_similar(common, sizes[a], sizes[a + step], percent)]
                seen.append((point[a], point[a + step]))
            for lo, hi in zip(starts[:-1], starts[1:]):
                if hi - lo > LEAF:
                    x, y = tree_pairs(counts[lo:hi], part[lo:hi], percent)
                    seen.append((point[lo + x], point[lo + y]))
            if seen:
                yield _pair_batch(np.concatenate([s[0] for s in seen]), np.concatenate([s[1] for s in seen]))

    placed = blocks.join(parts, "point", "left").withColumn("part", F.coalesce("part", "point"))
    open_blocks = placed.groupBy("block").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).filter("lo <> hi")
    return (placed.join(open_blocks.select("block"), "block").join(points.select("point", "counts"), "point")
            .repartition("block").sortWithinPartitions("block").mapInArrow(emit, "src long, dst long").distinct())


def _bounded_pairs(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Drop pairs that the counts per group rule out."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (unpack_counts(batch.column(c)) for c in ("counts", "other"))
            ok = _may_be_similar(np.minimum(a, b).sum(axis=1), a.sum(axis=1), b.sum(axis=1), percent)
            yield batch.select(["src", "dst"]).filter(pa.array(ok))

    side = lambda name, counts: points.select(F.col("point").alias(name), F.col("counts").alias(counts))
    return (pairs.join(side("src", "counts"), "src").join(side("dst", "other"), "dst")
            .select("src", "dst", "counts", "other").mapInArrow(check, "src long, dst long"))


def _quarter(hashes: np.ndarray) -> np.ndarray:
    """The shingles with the lowest quarter of hash values, as 32 bits each; ``hashes`` are sorted."""
    return (hashes[:np.searchsorted(hashes, _HIGH >> np.uint64(2))] >> np.uint64(29)).astype(np.uint32)


def quarter_allows(a: np.ndarray, size: int, other: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether a set can be similar to ``other``, given its size and its quarter ``a``.

    Every common shingle of the quarter is found and all the others are taken as common, so a
    similar pair always passes.
    """
    b = _quarter(other)
    common = int(np.isin(a, b).sum()) + min(size - len(a), len(other) - len(b))
    return similar(size, len(other), common, percent)


def _pair_schema(texts: DataFrame) -> str:
    """A pair of points and, as left and right, the documents that hold their texts."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    return f"src long, dst long, left {kind}, right {kind}"


def _plausible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Drop pairs that a quarter of their shingles rules out; only that quarter is moved."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in chunks(batches):
            hashes, first = shingle_sets(left)
            quarters = [_quarter(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in PAIR), pa.array(np.diff(first)), pa.array(quarters, pa.binary())],
                [*PAIR, "n", "quarter"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, right in chunks(batches):
            hashes, first = shingle_sets(right)
            ok = [quarter_allows(np.frombuffer(q, dtype=np.uint32), n, hashes[a:b], percent) for q, n, a, b in
                  zip(batch.column("quarter").to_pylist(), batch.column("n").to_pylist(), first[:-1], first[1:])]
            yield batch.select(PAIR).filter(pa.array(ok, pa.bool_()))

    sent = (pairs.join(texts.select(F.col("doc_id").alias("left"), "text"), "left").select(*PAIR, "text")
            .mapInArrow(send, _pair_schema(texts) + ", n long, quarter binary"))
    return (sent.join(texts.select(F.col("doc_id").alias("right"), "text"), "right")
            .select(*PAIR, "n", "quarter", "text").mapInArrow(check, _pair_schema(texts)))


def _verified(pairs: DataFrame, points: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar indeed."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in chunks(batches):
            for part, right in chunks(iter([batch]), "other", 1 << 62):
                (a, at), (b, bt) = shingle_sets(left), shingle_sets(right)
                ok = [similar(at[i + 1] - at[i], bt[i + 1] - bt[i],
                              len(np.intersect1d(a[at[i]:at[i + 1]], b[bt[i]:bt[i + 1]], True)), percent)
                      for i in range(len(left))]
                yield part.select(["src", "dst"]).filter(pa.array(ok, pa.bool_()))

    for point, doc in (("src", "left"), ("dst", "right")):
        pairs = pairs.join(points.select(F.col("point").alias(point), F.col("doc_id").alias(doc)), point)
    return (_plausible(pairs, texts, percent).join(texts.select(F.col("doc_id").alias("left"), "text"), "left")
            .join(texts.select(F.col("doc_id").alias("right"), F.col("text").alias("other")), "right")
            .select("src", "dst", "text", "other").mapInArrow(check, "src long, dst long"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when their shingle sets' Jaccard similarity is at least ``percent`` / 100;
    component_id is the smallest doc_id reachable by links. Documents with a null text or no
    words have an empty set and form components of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    members = materialize(_points(docs), "near_members")
    points = materialize(members.filter("n > 0").groupBy("point").agg(
        F.min("doc_id").alias("doc_id"), F.first("counts").alias("counts")), "near_points")
    blocks = materialize(_blocks(docs, _frequent(docs, members.count()), percent), "near_blocks")
    crowded = points.join(blocks.select("point").distinct(), "point", "left_semi").select("doc_id")
    # A shuffled join leaves each bucket's texts in one task, which then writes one file.
    texts = stored_by(docs.join(crowded.hint("shuffle_hash"), "doc_id", "left_semi"), "doc_id", "near_texts")

    pivots = materialize(_verified(_bounded_pairs(_pivot_pairs(blocks), points, percent), points, texts, percent), "near_links")
    parts = connected_components(pivots).select(F.col("address").alias("point"), F.col("component").alias("part"))
    parts = materialize(parts, "near_parts")
    rest = materialize(_verified(_tree_candidates(blocks, points, parts, percent), points, texts, percent), "near_links")
    links = pivots.unionByName(rest)
    parts = materialize(connected_components(links).select(
        F.col("address").alias("point"), F.col("component").alias("part")), "near_parts")

    placed = members.join(parts, "point", "left").withColumn("part", F.coalesce("part", "point"))
    smallest = materialize(placed.filter("n > 0").groupBy("part").agg(F.min("doc_id").alias("component_id")), "near_ids")
    return (placed.withColumn("part", F.when(F.col("n") > 0, F.col("part"))).join(smallest, "part", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
