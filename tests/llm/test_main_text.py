"""Main text of made-up pages whose articles are known."""

from corpus_bayes.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{x}}</style></head><body class="has-sidebar">
<div>We use   cookies &amp; more.</div><ul><li><a href=/{i}>Topic {i}</a></li><li><a href=/x>Other {i}</a></li></ul>
<div id="left-sidebar"><p>Side {i}</p></div>{banner}<div><h2>Story {i}</h2><p>First <b>bold</b><br>line {i}.<p>Second &lt;p&gt; line {i}.
<p>Share this story</div><script>var a = "<p>no {i}</p>"</script><form><p>Name {i}</p></form>
<section class="comments"><p>Comment {i}</p></section><footer>Foot {i}</footer></body></html>"""


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "'x' as text")
    return [(r.page_id, r.text) for r in main_text.extract(pages).collect()]


def test_varying_slots_are_content_and_constant_ones_are_not(spark):
    banner = "<div class='ad-banner'><p>Buy {i}</p></div>"
    rows = [(i, f"http://a.org/{i}", PAGE.format(i=i, banner=banner.format(i=i) if i % 3 else "")) for i in range(40)]
    assert sorted(texts(spark, rows)) == [(i, f"Story {i}\nFirst bold line {i}.\nSecond <p> line {i}.") for i in range(40)]


def test_an_article_is_taken_whole(spark):
    article = "<body><p>Teaser</p><article><header><h1>H</h1></header>a<p><a href=/>only links</a><div>b</div>c<article class=comment>no</article></article>"
    rows = [(i, "http://a.org/x", article) for i in range(30)]  # copies of one article stay whole
    assert {t for _, t in texts(spark, rows)} == {"H\na\nonly links\nb\nc"}


def test_odd_pages(spark):
    deep = "<div>" * 5_000 + "deep" + "</div>" * 5_000
    pages = [None, "", "plain\t text", deep, "<p>" + "long " * 50_000, "</p></div>x<!-- open <p>y", "<a <b> 1 < 2 &eacute;&#65;", "<script>never closed <p>x", "<p>x"]
    want = ["", "", "plain text", "deep", ("long " * 50_000).strip(), "x", "<a 1 < 2 éA", "", "x"]
    rows = [(i, None if i % 2 else "nowhere", page) for i, page in enumerate(pages)] + [(None, None, "<p>x"), (8, None, "<p>x")]
    found = texts(spark, rows)
    assert sorted(found[:], key=str) == sorted([*enumerate(want), (None, "x"), (8, "x")], key=str)
    assert texts(spark, []) == []


def test_matching_keeps_order_and_parents():
    def tree(*children):
        return [(0, ""), *((0, c) for c in children)]

    assert main_text.match(tree("a", "b", "c"), tree("b", "a", "c")) in ({0: 0, 1: 2, 3: 3}, {0: 0, 2: 1, 3: 3})
    nested, other = [(0, ""), (0, "a"), (1, "x"), (0, "a"), (3, "y"), (3, "z")], [(0, ""), (0, "a"), (1, "y"), (1, "z")]
    assert main_text.match(nested, other) == {0: 0, 1: 3, 2: 4, 3: 5}
    merged = main_text.merge(tree("a", "c"), tree("a", "b", "c", "d"))
    assert merged == tree("a", "b", "c", "d") and main_text.merge(merged, tree("b")) == merged
