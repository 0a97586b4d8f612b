"""Main text, URL verdicts and nearest vectors on made-up rows."""

import numpy as np
import pytest

from riskframe.llm.extraction import Page, extract_main_text
from riskframe.llm.neighbours import hilbert_index, nearest_vectors
from riskframe.llm.reputation import judge_urls


def test_main_text_of_one_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
    <header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Cookies!</div>
    <article><header><h1>Head &amp; line</h1></header><p><b>First<br>line<p>Second&nbsp; line <i>here</i><form>Name <input></form>
    <div class="comments"><p>Nice!</div><blockquote title="a>b">Quote</blockquote></article><aside>More</aside><footer>&copy;</footer>"""
    assert Page(page).main_text() == "Head & line\nFirst line\nSecond line here\nQuote"
    assert Page("").main_text() == "" and Page("plain <b>text").main_text() == "plain text" and Page("a < b <").main_text() == "a < b <"


def test_recurring_parts_of_a_site_go_and_articles_stay(spark):
    def page(i, host):
        return (i, f"http://{host}/{i}", f"<body><div><span>Welcome to our site</span></div><div><p>Story {i} is told here at some length.</p><p>Same line.</p></div></body>", "own")

    pages = [page(i, "a.com") for i in range(8)] + [page(9, "b.com"), (10, None, None, "own"), (11, "x", "", "own"), page(9, "b.com")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string, text string")).collect()
    text = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == 12
    assert text[3] == "Story 3 is told here at some length.\nSame line." and text[9].startswith("Welcome") and text[10] == text[11] == ""
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_url_rules_and_reputation(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    urls = ["http://a.Example.com/en/x?q", "https://www.example.com/en/", "http://example.com", "http://notexample.com/en/", "no host", None, "http://bad.org/x", "http://new.bad.org/x", "http://good.org/x", "http://bad.org/x"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    outcomes = [("bad.org", 1)] * 60 + [("good.org", 0)] * 300 + [("fine.net", 0)] * 50 + [("bad.org", None)]
    rows = {r["page_id"]: r for r in judge_urls(pages, spark.createDataFrame(outcomes, "host string, bad int"), rules).collect()}
    assert [(rows[i]["rule"], rows[i]["verdict"]) for i in range(4)] == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "allow"), ("com/", "allow")]
    assert (rows[0]["host"], rows[0]["path"], rows[2]["path"]) == ("a.example.com", "/en/x", "") and rows[4]["host"] == rows[5]["host"] == ""
    assert [rows[i]["verdict"] for i in (6, 8, 9)] == ["block", "allow", "block"]
    assert rows[8]["bad_share"] < rows[7]["bad_share"] < rows[6]["bad_share"]
    none = spark.createDataFrame([], "host string, bad int")
    assert judge_urls(pages, none, []).count() == len(urls) and judge_urls(pages.where("false"), none, rules).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        key = hilbert_index(cells, bits)
        assert sorted(key) == list(range(len(cells))) and (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 12))
    vectors[700:900] = vectors[700]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] + [1.0] * 11), (5003, [None] + [1.0] * 11), (5004, []), (None, [1.0] * 12), (5005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found: dict = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5].tolist()
        hits += len(set(best) & {i for i, _ in found[q]})
        assert [i for i, _ in found[q]] == sorted((i for i, _ in found[q]), key=lambda i: (-score[i], i))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert [i for i, _ in found[750]] == [700, 701, 702, 703, 704]
    few = table.where("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6 and nearest_vectors(few.where("false"), few).count() == 0


BODY = "<h1>Title</h1><p>" + "The text of the article. " * 8 + "</p><p class='share-price'>Price 3.50</p>"
FOUND = "Title\n" + ("The text of the article. " * 8).strip() + "\nPrice 3.50"


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><article>{}</article></div><aside>Other</aside>",
    "<div class='page no-sidebar'><main>{}</main><div class='sidebar'>Links</div></div><footer>Foot</footer>",
    "<section id='search-results-page'><article>{}</article></section>",
    "<div class='social-science'>{}</div>",
    "<form action='/'><nav>Home</nav><div>{}</div><footer>Foot</footer></form>",
    "<form><article>{}</article></form><p>Copyright</p>",
    "<article>{}</article><section class='comments'><article>" + "A reader's comment. " * 60 + "</article></section>",
])
def test_article_survives_what_stands_around_it(page):
    assert Page(f"<html><body>{page.format(BODY)}</body></html>").main_text() == FOUND


def test_parts_shared_by_few_or_by_equal_articles_stay(spark):
    table, menu = "<table><tr><td>shared table</td></tr></table>", "<div>site links</div>"
    rows = [(i, f"https://a.example/{i}", f"<body>{menu}<p>Article {i} with some words of its own</p>{table if i < 5 else ''}</body>") for i in range(12)]
    copies = [(100 + i, f"https://b.example/{i}", "<body><p>One article under many addresses</p><ul><li>its list</li></ul></body>") for i in range(8)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows + copies, "page_id int, url string, html string")).collect()}
    assert all(("shared table" in found[i]) == (i < 5) and "site links" not in found[i] for i in range(12))
    assert all(found[100 + i].endswith("its list") for i in range(8))
