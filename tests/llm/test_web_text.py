"""Main text of made-up web pages."""

from __future__ import annotations

import html as escaping
import random

import pytest

from ledgerlens.llm.web_text import extract_main_text, main_text, page_main_text

LONG = "This sentence is long enough to be told from a menu by its ratio of text to tags, whatever stands around it."
MENU = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "About us", "Contact")) + "</ul>"


@pytest.mark.parametrize("page,expected", [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav><footer>&copy; 2024</footer>", ""),
    ("only text &amp; no tags", "only text & no tags"),
    (f"<article><h1>T</h1><p>{LONG}</p><p>Ok.</p></article>", f"T\n\n{LONG}\n\nOk."),
    ("<article><p>a<b>b</b>c\n \t d<br>e&nbsp;f</p></article>", "abc d e f"),
    # Elements left open, and end tags that fit nothing.
    (f"<article><p><b>{LONG}<br><p>second</i></p></span></article><footer>f", f"{LONG}\n\nsecond"),
    # Scripts may hold tags, and text goes on after a script or a button inside a line.
    ("<article><p>be<script>var t='</p>';</script>fore <button>Share</button>after</p></article>", "before after"),
    (f"<article><p>{LONG}</p><aside>see also</aside><div class='share-bar'>Tweet</div><p>end</p>"
     f"<section id='comments'><article class='comment'><p>{LONG} I agree.</p></article></section></article>",
     f"{LONG}\n\nend"),
    # No article element: the section with most dense text, its title and its short lines.
    (f"<body><div id='top'>{MENU}</div><div class='page-with-sidebar'><div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p>"
     f"<p>{LONG}</p></div></div><div class='sidebar'><p>{LONG}</p></div></div><div class='cookie-notice'>We use cookies"
     f"</div><form>{LONG}</form></body>", f"Title\n\n{LONG}\n\nShort.\n\n{LONG}"),
    (f"<body>{MENU}<p>{LONG}</p><p>{LONG}</p></body>", f"{LONG}\n\n{LONG}"),
    (f"<main><table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul><p>{LONG}</main>", f"a b\n\nc\n\nx\n\ny\n\n{LONG}"),
    ("<article><p>cut off in a tag <a hre", "cut off in a tag"),
])
def test_pages(page, expected):
    assert main_text(page) == expected


def test_every_block_of_random_articles_is_found():
    rng = random.Random(3)
    for _ in range(200):
        blocks = [" ".join(rng.choice(["a", "&", "<b>", "word", "naïve", '"x"', "日本"]) for _ in range(rng.choice([1, 2, 9, 80])))
                  for _ in range(rng.randint(1, 12))]
        body = "".join(f"<p>{escaping.escape(b)}" + rng.choice(["", "</p>", "</p>\n"]) for b in blocks)
        page = (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav>{MENU}</nav><div class='ad'>{LONG}</div>"
                f"<article>{body}</article><footer>{LONG}</footer></body></html>")
        assert main_text(page) == "\n\n".join(blocks)


def test_rows_of_a_table(spark, tmp_path):
    """Own columns named text and n_chars play no part; repeated rows stay."""
    rows = [(1, "u", f"<article>{LONG}</article>", 5, "x"), (1, "u", f"<article>{LONG}</article>", 5, "x"),
            (None, None, None, None, None), (2, "v", "<article><p>é</p>" + "<p>w</p>" * 20_000, 1, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, text string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((tuple(r) for r in page_main_text(spark, str(tmp_path)).collect()), key=repr)
    text = "\n\n".join(["é"] + ["w"] * 20_000)
    assert got == sorted([(1, "u", LONG, len(LONG))] * 2 + [(None, None, "", 0), (2, "v", text, len(text))], key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0
