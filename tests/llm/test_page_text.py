from lossledger.llm.page_text import main_text

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_markup_that_names_itself(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{x:0}</style></head><body class="with-sidebar"><script>var t="</p>";go()</script>
      <header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div><!-- ad <p>no</p> -->
      <div class="ad">Buy</div><article><header><h1>Title &amp; more</h1></header><p>One <b>bold<br>line   of
      text.<p>Two &lt;b&gt; &eacute;&#233;&nbsp;x</p><form>Name <input></form><ul><li>a<li>b</ul><div id="comments"><article>I agree</article></div></article>
      <aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert texts(spark, [(1, "http://a.example/x", page)]) == {1: "Title & more\nOne bold line of text.\nTwo <b> éé x\na\nb"}


def test_entropy_decides_where_markup_says_nothing(spark):
    page = lambda i: f"<div class='top'>Welcome to our site</div><div class='x1'><p>Story number {i}</p></div><div class='end'>All rights reserved</div>"
    rows = [(i, f"https://news.example/{i}", page(i)) for i in range(12)]
    rows += [(50, "https://single.example/", page(50)), (51, "https://other.example/", "<section>Only here</section>")]
    assert texts(spark, rows) == {i: f"Story number {i}" for i in [*range(12), 50]} | {51: "Only here"}


def test_a_host_of_copies_keeps_its_article(spark):
    rows = [(i, "http://copies.example/", "<nav>Menu</nav><article><p>Same text</p></article>") for i in range(30)]
    assert set(texts(spark, rows).values()) == {"Same text"}


def test_copies_without_article_markup_are_no_boilerplate(spark):
    page = lambda text: f"<div class='top'>Welcome to our site</div><div class='x1'><p>{text}</p></div>"
    copies = [(i, "http://copies.example/", page("Same text")) for i in range(67)]
    assert set(texts(spark, copies[:30]).values()) == {"Welcome to our site\nSame text"}
    mirrors = [(i, f"http://mirror{i}.example/", page("Same text")) for i in range(30)]
    assert set(texts(spark, mirrors).values()) == {"Welcome to our site\nSame text"}
    others = [(100 + i, "http://copies.example/", page(f"Story number {i}")) for i in range(33)]
    assert texts(spark, copies + others) == {i: "Same text" for i in range(67)} | {100 + i: f"Story number {i}" for i in range(33)}


def test_recurring_headings_stay_with_their_text(spark):
    page = lambda i: f"""<div class='top'><h1>Our site</h1></div><div class='x1'><h2>Summary</h2><p>Story {i}</p><div><h3>Facts</h3></div><dl><dt>Price<dd>{i} pesos</dl></div>
      <div class='x2'><h2>About us</h2><p>We write stories</p></div>"""
    rows = [(i, "http://news.example/", page(i)) for i in range(12)]
    assert texts(spark, rows) == {i: f"Summary\nStory {i}\nFacts\nPrice\n{i} pesos" for i in range(12)}


def test_a_word_or_form_around_the_page_does_not_empty_it(spark):
    inner = lambda i: f"<div class='menu'>Home News</div><div class='x1'><p>Story number {i} is about rice</p></div><div class='share'>Tell {i}</div>"
    for start, end in [("<div class='content no-sidebar'>", "</div>"), ("<form id='aspnet'>", "</form>"), ("<form><div class='has-comments'>", "</div></form>"),
                       ("<div class='has-comments'><article>", "</article></div>"), ("<article><form>", "</form></article>")]:
        rows = [(i, "http://news.example/", f"<div>Welcome to our site, where all is well</div>{start}{inner(i)}{end}") for i in range(10, 22)]
        assert texts(spark, rows) == {i: f"Story number {i} is about rice" for i in range(10, 22)}, start


def test_long_comments_and_sidebars_beside_an_article_go(spark):
    page = lambda i: f"<article>Story {i}</article><div class='sidebar'>{f'Other {i} ' * 50}</div><div class='comments'><p>{f'I agree {i} ' * 50}</p></div>"
    assert texts(spark, [(i, "http://news.example/", page(i)) for i in range(12)]) == {i: f"Story {i}" for i in range(12)}
    page = lambda i: f"<div>Story {i} is a story about rice and rain</div><div class='comments'><p>{f'I agree {i} ' * 12}</p></div>"
    assert texts(spark, [(i, "http://news.example/", page(i)) for i in range(12)]) == {i: f"Story {i} is a story about rice and rain" for i in range(12)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "x", "plain & simple"), (4, "http://h/", "<p"), (5, "http://h/", "<nav>a</nav>"), (6, "http://h/", "<p>" + "w " * 50000), (6, None, "</p></div>end")]
    got = main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.page_id, len(r.text)) for r in got) == [(1, 0), (2, 0), (3, 14), (4, 0), (5, 0), (6, 3), (6, 99999)]
    clashing = spark.createDataFrame([(1, "u", "<p>a</p>", "old", "h", "p")], SCHEMA + ", text string, host string, page string")
    assert [tuple(r) for r in main_text(clashing).collect()] == [(1, "u", "h", "p", "a")]
    assert main_text(clashing.limit(0)).collect() == []
