"""Main text of made-up pages, and of pages built around known paragraphs."""

from __future__ import annotations

import random

import pytest

from pitwall.llm import html_text

SCORES = html_text.scores({})
CASES = {
    "": "", "just text": "just text", "<p>a < b and <b>x</b>y</p>": "a < b and xy", "<!-- open <p>x</p>": "",
    "<script>var x='<p>long text here</p>'</script><p>t</p>": "t", "<nav><a>One</a><a>two</a>": "",
    "<div class=nav><a>menu</a><article><h1>Hi</h1><p>Main words</p></article>": "Hi\nMain words",
    "<p>caf&eacute; &amp; t&#233;a &lt;b&gt;<p>two\n\n  lines<br>here&nbsp;now": "café & téa <b>\ntwo lines here now",
    "<p title='a > b'>quoted</p><p class=\"x\" hidden>secret words here</p>": "quoted",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a b\nc",
}


@pytest.mark.parametrize("page", CASES)
def test_small_pages(page):
    assert html_text.main_text(page, SCORES) == CASES[page]


def test_best_run_equals_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        values = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        start, end = html_text.best_run(values)
        assert sum(values[start:end]) == max([0, *(sum(values[a:b]) for a in range(13) for b in range(a, 13))])


def page(rng: random.Random, paragraphs: list[str], main: str) -> str:
    """A made-up page around the paragraphs, with everything that is not its main text."""
    def noise(n: int) -> str:
        return " ".join(rng.choice(["great", "offer", "click", "here", "now"]) for _ in range(n))

    before = [f"<header><h2>{noise(3)}</h2><ul><li><a href=/a>{noise(1)}</a></ul></header>", f"<nav>{noise(9)}</nav>",
              f"<div class='cookie-notice'><p>{noise(30)}</p></div>", f"<form action=/s>{noise(5)}<input name=q></form>"]
    after = [f"<aside><p>{noise(40)}</p></aside>", f"<section id=comments><div class=comment>{noise(60)}</div></section>",
             f"<footer><p>&copy; {noise(12)}</p></footer>"]
    middle = f"<div class=advert>{noise(25)}</div>"
    half = len(paragraphs) // 2
    text = "".join(f"<p>{p}</p>\n" for p in paragraphs[:half]) + middle + "".join(f"<p>{p}\n" for p in paragraphs[half:])
    rng.shuffle(before)
    return f"<html><head><title>{noise(4)}</title><style>p{{}}</style></head><body>{''.join(before)}<{main}>{text}</{main}>{''.join(after)}"


def test_pages_around_known_paragraphs(spark):
    rng, rows, expected = random.Random(8), [], {}
    for i in range(60):
        paragraphs = [" ".join(rng.choice(["stone", "river", "été", "cloud"]) for _ in range(rng.randint(1, 40))) for _ in range(6)]
        rows.append((i, None if i % 7 else f"u{i}", page(rng, paragraphs, ["article", "main", "div"][i % 3]), 5))
        expected[i] = "\n".join(paragraphs)
    rows += [(100, "u", None, 1), (101, "u", "", 1), rows[0], (None, None, "<p>no id</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = html_text.extract_main_text(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert {r.page_id: r.text for r in found} == expected | {100: "", 101: "", None: "no id"}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_learned_scores_keep_their_sign(spark):
    pages = spark.createDataFrame([(i, "u", "<div>" * 9 + "<p>out</p><article><p>in in in</p></article>") for i in range(30)],
                                  "page_id long, url string, html string")
    values = html_text.learned_scores(pages)
    assert all((value < 0) == (kind[0] == "<" or kind == "hole") for kind, value in values.items())
    assert values["<div"] < SCORES["<div"] and values["word"] > SCORES["word"] > values["beyond"]


def test_very_long_pages_take_linear_time():
    for broken in ('<a "', "<a '\">", "<p>", "</b>", "<div class=ad>", "<!--", "<b x"):
        html_text.main_text(broken * 100_000, SCORES)
    assert html_text.main_text("<p>one two</p>" * 100_000, SCORES).count("\n") == 99_999
