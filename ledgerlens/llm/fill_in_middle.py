"""Fill-in-the-middle training texts: move the middle of a text to its end, behind marks.

All texts of a batch lie in one byte array. Two cuts split a text into prefix, middle and suffix,
and each part moves by a fixed distance. A difference array holds the change of that distance at
every cut, its running sum is the displacement of each byte, and one scatter writes the whole
output. Restoring reads the marks back and gathers the bytes by the same means.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textbytes import Texts, chunks
from ledgerlens.session import ship_package

# Marks before the prefix, the suffix and the middle; all have the form <letter>.
PREFIX, SUFFIX, MIDDLE = b"PSM"
MARK = 3
# Of 100 texts, those left plain, and of 100 others, those with the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
FORMS = np.array(["plain", "psm", "spm"])


def _marks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where marks start, and the text each stands in; a mark never spans two texts."""
    data = texts.data
    letter = np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8))
    at = np.flatnonzero((data[:-2] == ord("<")) & letter & (data[2:] == ord(">")))
    text = np.searchsorted(texts.offsets, at, side="right") - 1
    whole = at + MARK <= texts.offsets[text + 1]
    return at[whole], text[whole]


def _displacement(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of every byte, given parts in order of their start; an empty part moves nothing."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change)[:-1]


def _laid_out(parts: np.ndarray, order: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Output start of each part, and the output length of each text.

    ``parts`` holds three lengths per text and ``order`` the output place of each part; a marked text
    has a mark before each of them.
    """
    sizes = parts + MARK * marked[:, None]
    placed = np.take_along_axis(sizes, np.argsort(order, axis=1), axis=1)
    before = np.cumsum(placed, axis=1) - placed
    totals = placed.sum(axis=1)
    begin = np.cumsum(totals) - totals
    return begin[:, None] + np.take_along_axis(before, order, axis=1) + MARK * marked[:, None], totals


# Output place of prefix, middle and suffix in each form.
_PLACES = np.array([[0, 1, 2], [0, 2, 1], [1, 2, 0]])


def rearrange(texts: Texts, draws: np.ndarray) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """Outputs, form numbers, lengths in code points and both cuts of every text.

    ``draws`` holds four unsigned integers per text: two for the cuts, one for plain texts, one for the form.
    """
    data, offsets = texts.data, texts.offsets
    points = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(points, offsets)
    length = np.diff(first)
    cuts = np.sort(draws[:, :2] % (length[:, None] + 1), axis=1)
    form = np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, 2, 1)
    form[(length == 0) | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)] = 0
    form[_marks(texts)[1]] = 0
    edges = np.append(points, len(data))[first[:-1, None] + cuts]
    starts = np.column_stack((offsets[:-1], edges))
    parts = np.diff(np.column_stack((starts, offsets[1:])), axis=1)
    marked = form > 0
    places, totals = _laid_out(parts, _PLACES[form], marked)
    out = np.empty(totals.sum(), dtype=np.uint8)
    out[np.arange(len(data)) + _displacement(starts.ravel(), (places - starts).ravel(), len(data))] = data
    for part, letter in enumerate((PREFIX, MIDDLE, SUFFIX)):
        mark = places[marked, part] - MARK
        out[mark], out[mark + 1], out[mark + 2] = ord("<"), letter, ord(">")
    return Texts(out, np.concatenate(([0], np.cumsum(totals)))), form, length, cuts


def restore(outputs: Texts, form: np.ndarray) -> Texts:
    """The texts that ``rearrange`` was given, from its outputs and form numbers alone."""
    data, offsets = outputs.data, outputs.offsets
    marks, text = _marks(outputs)
    marked = np.flatnonzero(form > 0)
    marks, text = marks[form[text] > 0], text[form[text] > 0]
    if not np.array_equal(text, np.repeat(marked, 3)):
        raise ValueError("a rearranged text must hold each of its three marks once")
    starts = np.repeat(offsets[:-1, None], 3, axis=1)
    ends = np.column_stack((offsets[1:], starts[:, :2]))
    # Marks stand in output order; the part behind each ends at the next mark or at the end of the text.
    begin = marks.reshape(-1, 3)
    stop = np.column_stack((begin[:, 1:], offsets[marked + 1]))
    places = _PLACES[form[marked]]
    starts[marked] = np.take_along_axis(begin, places, axis=1) + MARK
    ends[marked] = np.take_along_axis(stop, places, axis=1)
    plain = form == 0
    starts[plain, 1:] = ends[plain, 1:] = offsets[1:][plain, None]
    ends[plain, 0] = offsets[1:][plain]
    lengths = (ends - starts).ravel()
    begins = np.cumsum(lengths) - lengths
    size = int(lengths.sum())
    back = data[np.arange(size) + _displacement(begins, starts.ravel() - begins, size)]
    return Texts(back, np.concatenate(([0], np.cumsum(lengths.reshape(-1, 3).sum(axis=1)))))


def _strings(texts: Texts) -> pa.Array:
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets.astype(np.int32)), pa.py_buffer(texts.data))


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    form is 'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain'. Cuts fall between code
    points and follow from the hash of doc_id, so a rerun, or a repeated row, gives the same output.
    A text that is null, empty or already holds a mark stays plain, with null part lengths; a null
    doc_id is hashed as empty text. Other columns play no part.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            drawn = np.column_stack([batch.column(f"draw{i}").to_numpy() for i in range(4)])
            out, form, length, cuts = rearrange(texts, drawn)
            plain = form == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length.astype(np.int64)), pa.array(FORMS[form]),
                 pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), _strings(out)],
                ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(
        convert, f"doc_id {kind}, n_chars long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rows: DataFrame) -> DataFrame:
    """Add ``restored``, the text rebuilt from the columns output and form; other columns stay."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, outputs in chunks(batches, "output"):
            form = np.array([list(FORMS).index(f) for f in batch.column("form").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, _strings(restore(outputs, form))],
                                             [*batch.schema.names, "restored"])

    ship_package(rows.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(convert, f"{schema}, restored string")


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text and of the text rebuilt from it."""
    rows = restore_texts(fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")))
    return rows.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
