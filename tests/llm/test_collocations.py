"""Collocations against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import collocations


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, min(5, len(words) - i) + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = set()
    for (lang, words), a in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                if a >= counts[lang, words[i:i + size]]:
                    inside.add((lang, words[i:i + size]))
    ranked = {}
    for (lang, words), a in found.items():
        if (lang, words) not in inside:
            n = totals[lang]
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * n // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k], n))
    return {(lang, rank + 1, phrase.decode(), -a, left, right, n, -score)
            for lang, rows in ranked.items()
            for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top])}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["the", "The", "of", "a", "a\x01", "\x00", "\x08b", "é", "日本", "new", "york", "b-c", " ", "x" * 300]
    ends = [" ", " ", " ", " ", " ", "\t", "  ", ". ", ", ", "\n", "\r\n", "?"]
    weights = [9, 3, 6, 5, 2, 1, 1, 3, 2, 5, 5, 2, 1, 1]
    rows = [("".join(w + rng.choice(ends) for w in rng.choices(words, weights, k=rng.choice([0, 1, 5, 60, 400]))),
             rng.choice(["en", "en", "de", None, "\x00"])) for _ in range(120)]
    return rows + [(None, "en"), ("", None)] + [("one passage that many rows share in full", "fr")] * 30


@pytest.mark.parametrize("batch_rows,top", [("10000", 2000), ("7", 15)])
def test_phrases_match_plain_counting(spark, rows, batch_rows, top):
    """Also with phrases that span many portions of the sorted stream."""
    docs = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(rows)], "text string, lang string, n int, words string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        counted = collocations.phrase_counts(docs.repartition(5), 6, portion=1).collect()
        got = {tuple(r) for r in collocations.mine_collocations(docs.repartition(5), least=6, top=top).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == expected(rows, 6, top)
    assert {r[0] for r in got} == {"en", "de", "und", "\x00", "fr"}
    whole = {(r.lang, *r.words): r.f for r in collocations.phrase_counts(docs, 6).collect()}
    assert {(r.lang, *r.words): r.f for r in counted} == whole


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    """Counts are made up here, as no test could hold so many words."""
    big = 3 * 10 ** 12 + 7
    counts = [([], 10 ** 15 + 3), (["a"], big), (["b"], big + 2), (["a", "b"], big - 1)]
    made = spark.createDataFrame([("en", w, f) for w, f in counts], "lang string, words array<string>, f long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: made)
    row = collocations.mine_collocations(made).first()
    assert row.score == 1000 * (big - 1) * (10 ** 15 + 3) // (big * (big + 2))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine_collocations(docs).count() == 0
