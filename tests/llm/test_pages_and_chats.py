"""Page and conversation operators on small invented rows."""

from panelcast.llm.conversations import maximal_conversations
from panelcast.llm.main_text import extract_main_text
from panelcast.llm.url_filter import judge_urls, split_name


def test_main_text_without_article_tags(spark):
    """Made-up pages of one host whose layout is plain div elements."""
    page = (
        "<html><head><title>t{0}</title></head><body><div id=top><a href=/>Home</a> <a href=/x>More</a></div>"
        "<div><div>Read our paper</div><div class='body'><h2>Head {0}</h2><p>Some <b>bo</b>ld &amp; long\n text {0} {1}"
        "<p>Second part {0} {1}</div></div><div class=comments><p>I disagree {0}</p></div><script>x()</script></body></html>"
    )
    rows = [(i, "https://h.example/a", page.format(i, "word " * 30)) for i in range(20)]
    rows += [(100, None, None), (101, "https://h.example/b", ""), (102, "x", "<p>alone &lt;")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    words = " ".join(["word"] * 30)
    assert found[3].text == f"Head 3 Some bold & long text 3 {words} Second part 3 {words}"
    assert [found[i].text for i in (100, 101, 102)] == ["", "", "alone <"]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def main_texts(spark, pages):
    """Main text of made-up pages, given as (URL, body) in the order of their ids."""
    rows = [(i, url, f"<html><body>{body}</body></html>") for i, (url, body) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_main_text_keeps_what_stands_beside_the_longest_part(spark):
    """Made-up pages: a headline beside its post, and short paragraphs beside a long one."""
    post = "<h1>Head {0}</h1><div class=post><p>" + "long " * 40 + "{0}</p></div>"
    short = "<article>" + "".join(f"<p>Part {k} of {{0}}</p>" for k in range(9)) + "</article><div><p>" + "more " * 80 + "{0}</p></div>"
    pages = [(f"https://{host}.example/", body.format(i)) for host, body in (("a", post), ("b", short)) for i in range(10)]
    found = main_texts(spark, pages)
    assert found[3] == "Head 3 " + "long " * 40 + "3"
    assert found[14] == " ".join(f"Part {k} of 4" for k in range(9)) + " " + "more " * 80 + "4"


def test_main_text_under_names_that_mention_asides(spark):
    """Made-up pages whose wrappers or headings bear names like those of asides."""
    body = "<div class=article-header><h1>Head {0}</h1></div><p>" + "long " * 20 + "{0}</p>"
    aside = "<div class='box sidebar'><p>Teaser {0}</p></div>"
    wrappers = [
        "<div class=with-sidebar>%s</div>", "<div id=no-ads>%s</div>", "<article class=comments-open>%s</article>",
        "<div class=sidebar><main>%s</main></div>", "<div class=widget>%s</div>", "<form>%s</form>",
    ]
    pages = [(f"https://h{k}.example/", (w % body + aside).format(i)) for k, w in enumerate(wrappers) for i in range(9)]
    assert main_texts(spark, pages) == [f"Head {i} " + "long " * 20 + str(i) for _ in wrappers for i in range(9)]


def test_main_text_without_repeated_notices(spark):
    """Made-up pages: two fixed paragraphs, one notice per language, and a host of four pages."""
    two = "<div><p>All rights are ours.</p><p>Ask before you copy.</p><p>Text {0}</p></div>"
    pages = [("https://a.example/", two.format(i)) for i in range(9)]
    for i in range(27):
        notice = ("Read the terms.", "Lies die Regeln.", "Lisez les conditions.")[i % 3]
        pages.append(("https://b.example/", f"<div><p>{notice}</p><p>Text {i}</p></div>"))
    pages += [("https://c.example/", two.format(i)) for i in range(4)]
    # Two near copies of one text are no template.
    pages += [("https://a.example/", f"<div><p>Printed twice</p><p>Copy {i}</p></div>") for i in range(2)]
    # Nor is an article that stands under many menus.
    pages += [("https://a.example/", f"<nav>Menu {i}</nav><div><p>Printed often</p></div>") for i in range(12)]
    texts = [f"Text {i}" for n in (9, 27, 4) for i in range(n)]
    assert main_texts(spark, pages) == [*texts, "Printed twice Copy 0", "Printed twice Copy 1", *["Printed often"] * 12]


def test_url_verdicts(spark):
    urls = [
        "https://casino-win.example.org/de/1", "http://WWW.casinowin.example.org/a?b", "https://garden.example.org/de/1",
        "http://x.net", "http://x.net/", "https://a.b.example.net/en/2", "notaurl", None,
    ]
    rules = (("net", "/", "block"), ("example.net", "/en/", "allow"))
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(rows, rules).collect()}
    assert [found[i].verdict for i in range(3)] == ["block", "block", "allow"]
    assert [found[i].rule for i in range(3, 8)] == [None, "net/", "example.net/en/", None, None]
    assert (found[1].host, found[1].path) == ("www.casinowin.example.org", "/a")
    assert (found[6].host, found[7].path, found[4].verdict, found[5].verdict) == ("", "", "block", "allow")
    assert split_name("freebets", {"free": 5, "bets": 5}, 100) == ["free", "bets"]


def test_names_split_alike_in_tables_of_any_size():
    for total in (100, 10**5, 10**9):
        known = {"bet": 10, "casino": 10, "garden": total // 50}
        found = [split_name(name, known, total) for name in ("mybet", "xyzcasino", "gardenpills", "qwrtz")]
        assert found == [["my", "bet"], ["xyz", "casino"], ["garden", "pills"], ["qwrtz"]]


def test_only_longest_snapshots_stay(spark):
    """Made-up chat turns."""
    full = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)]
    chats = {5: full, 3: full[:2], 4: full[:1], 7: full, 8: [("user", "bye")], 9: [("assistant", "hi")]}
    rows = [(c, t, r, x, 0) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rows += [rows[0], (None, 1, "user", "lost", 0)]
    found = {r.conv_id: r for r in maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")).collect()}
    assert {k: (r.n_turns, r.copies) for k, r in found.items()} == {5: (3, 2), 8: (1, 1), 9: (1, 1)}
    assert found[5].rendered.count("<|im_end|>") == 3


def test_main_text_keeps_headings_that_articles_share(spark):
    """Made-up pages: fixed headings in articles, or in the main element, beside a fixed notice."""
    inner = "<h2>Introduction</h2><p>Text {0}</p><h2>Conclusion</h2><p>More {0}</p>"
    bodies = [f"<main><article>{inner}</article><div><p>Terms apply.</p></div></main>", f"<main>{inner}</main><div><p>Terms apply.</p></div>"]
    pages = [(f"https://h{k}.example/", body.format(i)) for k, body in enumerate(bodies) for i in range(9)]
    assert main_texts(spark, pages) == [f"Introduction Text {i} Conclusion More {i}" for _ in bodies for i in range(9)]


def test_main_text_of_deep_pages_and_stray_quotes(spark):
    """Made-up pages: thousands of nested elements, and apostrophes that open no value."""
    deep = "<div>" * 5000 + "<article><p>Far {0}</p><p>down</p></article>" + "</div>" * 5000
    stray = "<article title=it's data-x = '>'><p>It's text {0}</p><p class=\"a>b\">Don't stop</p></article>"
    pages = [(f"https://h{k}.example/", body.format(i)) for k, body in enumerate((deep, stray)) for i in range(4)]
    assert main_texts(spark, pages) == [f"Far {i} down" for i in range(4)] + [f"It's text {i} Don't stop" for i in range(4)]
