"""Fill-in-the-middle texts against a plain restatement on small made-up texts."""

from __future__ import annotations

import hashlib

import pytest

from ledgerlens.llm import fill_in_middle

TEXTS = [None, "", "a", "é", "<", "S>", "a<b><S", "text with a <M> mark", "<P>", "x" * 50_000, "naïve 日本語 text 😀 end",
         "two\nlines\r\n", "same", "same"] + [f"{'<' * (i % 4)}number {i} é{'>' * (i % 3)}" for i in range(120)]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Columns besides doc_id and text carry names that the operator uses itself."""
    path = tmp_path_factory.mktemp("fim")
    rows = [(None if i == 5 else i // 2 * 2, text, "x", i) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, form string, draw0 int").write.parquet(
        f"{path}/documents.parquet")
    return str(path), rows


def test_texts_are_cut_moved_and_restored(spark, folder):
    path, rows = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    got = [tuple(r) for r in fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)).collect()]
    want = [(i, *expected(i, text), text or "") for i, text, _, _ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_document_digests(spark, folder):
    path, rows = folder
    got = [tuple(r) for r in fill_in_middle.document_fill_in_middle(spark, path).collect()]
    want = []
    for i, text, _, _ in rows:
        *cuts, output = expected(i, text)
        want.append((i, *cuts, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or ""))))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)).count() == 0
