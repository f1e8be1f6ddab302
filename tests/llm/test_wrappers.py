"""Main text of web pages. All pages are made up for the tests."""

import random

import pytest

from cabstar.llm import markup
from cabstar.llm.wrappers import main_texts

PAGE = """<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head><body class="has-sidebar">
<nav><a href=/>Home</a> <a href=/{n}>More {n}</a></nav><div class="cookie-notice">We use <b>cookies</b> {n}</div>
<article><header><h1>{title}</h1></header><p class=x>Printed by the daily press.</p>{body}<form>Write to us</form>
<div id="comments"><p>Nice {n}!</p></div></article><footer>Page {n}</footer><script>var a = "<p>no</p>";</script></body></html>"""


def texts(pages, **options):
    return [(r.page, r.text) for r in main_texts(pages, **options).collect()]


@pytest.fixture(scope="module")
def site(spark):
    rows = []
    for n in range(12):
        body = "".join(f"<p>Part {i} of <i>story</i>{n} &amp; more<br>here\n  now" for i in range(n % 4 + 1))
        rows.append((f"http://Site.example/{n}", PAGE.format(n=n, title=f"Story {n}", body=body)))
    return spark.createDataFrame(rows, "url string, html string")


@pytest.mark.parametrize("most", [1_000_000, -1])
def test_template_and_marked_elements_go(site, most):
    for page, text in texts(site, most=most):
        n = int(page.url.rpartition("/")[2])
        parts = [f"Part {i} of story{n} & more here now" for i in range(n % 4 + 1)]
        assert text == " ".join([f"Story {n}", *parts])


def test_copies_do_not_make_a_template(spark):
    copies = [("http://a.example/1", f"<article><p>All of it.</p></article><footer>{i}</footer>") for i in range(20)]
    others = [("http://a.example/2", f"<article><p>Text {i}.</p></article>") for i in range(4)]
    found = texts(spark.createDataFrame(copies + others, "url string, html string"))
    assert sorted(t for _, t in found) == ["All of it."] * 20 + [f"Text {i}." for i in range(4)]


def test_odd_pages(spark):
    cases = {
        None: "", "": "", "plain words": "plain words", "<p>a<p>b": "a b", "<ul><li><a href=x>Menu</a></ul><p>a": "a",
        "<article><p>cut off <b>her": "cut off her", "a<script>var x = '</p>'": "a", "x<!-- no -->y": "xy",
        "<form><article>in a form</article></form>": "in a form", "<td>1<td>2</table>&nbsp;3": "1 2 3",
        "<div>" * 3000 + "deep": "deep",
    }
    rows = [(None, html, "kept", 1) for html in cases] * 2
    pages = spark.createDataFrame(rows, "url string, html string, text string, host int")
    found = texts(pages)
    assert sorted((p.html or "", t, p.text, p.host) for p, t in found) == sorted(
        (html or "", want, "kept", 1) for html, want in [*cases.items()] * 2)
    assert texts(pages.limit(0)) == []


def test_invalid_bytes(spark):
    pages = spark.sql("select 'x' as url, cast(X'61ff62' as string) as html")
    assert [t for _, t in texts(pages)] == ["a�b"]


def slow_matches(a, b):
    """Simple tree matching by its definition, over (name, children) trees."""
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1]):
        for j, y in enumerate(b[1]):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + slow_matches(x, y))
    return best[-1][-1] + 1


def random_tree(dice, depth=1):
    return dice.choice("ab") if depth > 1 else "r", [random_tree(dice, depth + 1) for _ in range(dice.randint(0, 3)) if depth < 5]


def flat(tree, depth=1):
    return [(depth, tree[0]), *[node for child in tree[1] for node in flat(child, depth + 1)]]


def test_matches_equal_brute_force():
    dice = random.Random(5)
    for _ in range(300):
        a, b = random_tree(dice), random_tree(dice)
        left, right = flat(a), flat(b)
        found = markup.matched_places(left, right)
        assert len(found) == slow_matches(a, b) == len(set(found.values()))
        assert all(left[i] == right[j] for i, j in found.items())
        assert [found[i] for i in sorted(found)] == sorted(found.values())
