"""Main text of made-up pages: broken heads, pages inside a form, deep nesting, and
pages put together from known paragraphs."""

import random
import time

import pytest

from linetally.llm.main_text import main_text

PARAGRAPH = "The river rose over night and the town moved its boats."
ARTICLE = f"<h1>High water</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH} Again.</p>"
TEXT = f"High water\n{PARAGRAPH}\n{PARAGRAPH} Again."


@pytest.mark.parametrize("page", [
    f"<html><head><title>River</title><body>{ARTICLE}</body></html>",
    f"<head><meta charset=utf-8><style>p {{}}</style>{ARTICLE}",
    f"<html><head><script>var a = '<body>';</script></head><body>{ARTICLE}",
    f"<body><form method=post><input name=state>{ARTICLE}<button>Send</button></form>",
    f"<body><form class=form-wide><div><main><article>{ARTICLE}</article></main></div><select><option>x</select></form>",
    f"<body><main>{ARTICLE}</main><form><p>Leave your address for the letter.</p><input></form>",
    f"<body><div class=sidebar><article>{ARTICLE}</article></div><div class=sidebar><p>Most read this week</p></div>",
])
def test_article_comes_back_whole(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("opening", ["<div>", "<p><button><div>", "<section><form>", "<ul><li>", "<table><tr><td>"])
def test_time_grows_with_the_depth_not_its_square(opening):
    def seconds(depth):
        began = time.process_time()
        main_text(opening * depth + ARTICLE)
        return time.process_time() - began

    seconds(1000)
    # Eight times the depth: 64 times the time if every tag walked up to the root.
    assert seconds(16_000) < 24 * seconds(2000) + 0.5


def test_pages_of_known_paragraphs():
    rng = random.Random(3)
    words = "river town boat wall night water bridge house rain street".split()
    for _ in range(60):
        paragraphs = [" ".join(rng.choices(words, k=rng.randint(12, 60))) + "." for _ in range(rng.randint(2, 9))]
        inner = "\n".join(f"<p>{p[:9]}<b>{p[9:14]}</b>{p[14:]}</p>" for p in paragraphs)
        menu = "<nav>" + "".join(f"<a href=/{w}>{w}</a> " for w in words) + "</nav>"
        wrap = rng.choice(["<article>{}</article>", "<div id=c{}</div>".replace("{}", ">{}"), "<main><div>{}</div></main>"])
        page = f"<header>{menu}</header><div class=page>{wrap.format(inner)}<aside><p>{paragraphs[0]}</p></aside></div>"
        assert main_text(f"<html><body>{page}<footer><p>All rights reserved.</p></footer>") == "\n".join(paragraphs)
