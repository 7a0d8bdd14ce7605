import time
from itertools import product

import numpy as np

from eventide.llm.main_text import cut, main_text, with_main_text
from eventide.llm.url_rules import with_verdicts

# Pages and addresses here are made up for the tests.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<div class="cookie-notice">We use cookies. Please agree to all of them now.</div><nav><a href=/>Home</a></nav>
<article><h1>A title</h1><p>First &amp; best  <b>line</b>.<br>More.<p>Second<form>Your name</form></article>
<div id="comments"><p>Reader: I do not agree with any of this at all.</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == "A title\nFirst & best line. More.\nSecond"
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""


def test_names_of_wrappers_and_headings_do_not_empty_a_page():
    text = "This is the first sentence of a text that is long enough to be one. And here it goes on for a while."
    article = f'<article><header class="entry-header"><h1>A title</h1></header><p>{text}<div class="section-header"><h2>Part</h2></div><p>{text}</article>'
    whole = f"A title\n{text}\nPart\n{text}"
    comments = f'<div id="comments"><article class="comment-body"><p>{text}</article></div>'
    for name in ("has-sidebar", "content-sidebar-wrap", "search", "newsletter-archive"):
        assert main_text(f'<div class="{name}">{article}</div>') == whole
        assert main_text(f'<div class="left-sidebar"><p>{text}</div>{article}{comments}') == whole
    assert main_text(f'<form id="page">{article}</form>') == whole
    assert main_text(f'<div class="has-sidebar"><p>{text}<p>{text}</div>') == f"{text}\n{text}"


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(1)
    for _ in range(40):
        scores = rng.normal(0, 2, 6).tolist()
        edges = {(a, b): float(rng.random() * 2) for a in range(6) for b in range(a + 1, 6) if rng.random() < 0.5}
        price = lambda kept: (sum(abs(s) for s, k in zip(scores, kept) if k != (s > 0))
                              + sum(w for (a, b), w in edges.items() if kept[a] != kept[b]))
        assert abs(price(cut(scores, edges)) - min(map(price, product([False, True], repeat=6)))) < 1e-6


def test_rows_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE, "u"), (1, PAGE, "u"), (2, None, "u")], "page_id int, html string, others string")
    assert sorted(len(r["text"]) for r in with_main_text(pages).collect()) == [0, 39, 39]
    assert with_main_text(pages.limit(0)).count() == 0


def test_longest_rule_wins(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de": "block", "/tmp/": "block"}
    urls = {"http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/"), "http://x.net/en/": ("x.net", "/en/", "net/"),
            "http://x.net": ("x.net", "", None), "http://example.com/dev#a": ("example.com", "/dev", "example.com/de"),
            "nonsense": ("", "", None), "ftp://b.org/tmp/a": ("b.org", "/tmp/a", "/tmp/"), None: ("", "", None)}
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, rule string")
    found = {r["url"]: (r["host"], r["path"], r["rule"]) for r in with_verdicts(pages, rules).collect()}
    assert found == urls


def test_text_goes_on_after_odd_tags():
    body = "<article><p>First words of the page.</p>{}<p>Last words of the page.</p></article>"
    for tag in ("<svg/>", "<svg width='1' />", "<button-group>", "<button>", "<canvas id='a>b'></canvas>", "<select><option>no</select>"):
        assert main_text(f"<html><body>{body.format(tag)}</body></html>") == "First words of the page.\nLast words of the page.", tag
    assert main_text(f"<html><head><title>No</title><meta charset=x><body>{body.format('')}") == "First words of the page.\nLast words of the page."


def test_pages_of_many_blocks_take_seconds():
    page = "".join(f"<p>{'A sentence of some length.' if i % 3 else 'x'}</p>" if i % 7 else "<p><a href=x>link text</a></p>" for i in range(50_000))
    start = time.perf_counter()
    assert main_text(page).count("sentence") > 20_000
    assert time.perf_counter() - start < 20
