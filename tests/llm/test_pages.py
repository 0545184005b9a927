"""Main texts of made-up pages, and url rules with trust from links."""

from __future__ import annotations

import pytest

from emberline.llm import host_trust, wrappers

ARTICLE = ("<html><head><title>x</title><style>p{{}}</style></head><body><nav><ul><li><a>Menu</a></ul></nav>"
           '<div class="ad">Buy</div><article><h1>A &amp; b</h1>{}<div class="comments"><p>First!</p></div></article>'
           "<footer>end</footer>")
BOARD = ('<body><div id="top-menu"><p>Menu</p></div><div class="post"><p>{}</p><p>more\n <b>bo</b>ld</p></div>'
         '<div class="sidebar"><p>side text that is rather long, longer than the post itself</p></div></body>')
PAGES = [
    (1, "http://a.example/1", ARTICLE.format("<p>one<p>two&nbsp;<br>x"), "A & b one two x"),
    (2, "http://a.example/2", ARTICLE.format("<p>only"), "A & b only"),
    (3, "http://b.example/1", BOARD.format("hello"), "hello more bold"),
    (4, "http://b.example/2", BOARD.format("<script>if (a < b) {}</script>world<!-- no -->"), "world more bold"),
    (5, None, "just text", "just text"), (6, "http://c.example", None, ""), (7, "", "", ""),
    (8, "http://d.example", "<p>a &nosuchname; <", "a &nosuchname; <"),
]


def test_main_texts(spark):
    frame = spark.createDataFrame([page[:3] for page in PAGES], "page_id bigint, url string, html string")
    rows = wrappers.extract_text(frame.union(frame.where("page_id = 1"))).collect()
    want = {page[0]: page[3] for page in PAGES}
    assert len(rows) == len(PAGES) + 1
    assert {row.page_id: row.text for row in rows} == want
    assert all(row.n_chars == len(row.text) for row in rows)
    assert wrappers.extract_text(frame.where("false")).count() == 0


def texts_by_page(spark, pages: list[str], host: str = "a.example") -> list[str]:
    """Main texts of the pages of one host, in order."""
    rows = [(k, f"http://{host}/{k}", html) for k, html in enumerate(pages)]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


def test_template_texts_are_left_out(spark):
    """Texts that a host repeats go, also from elements with neutral names inside the article."""
    page = ("<body><article><div class='c7'><p>Home</p><p>Topics</p></div><h1>Title {0}</h1>{1}<p>Story {0} begins here</p>"
            "<p>Yes.</p><p>It ends {0}</p><div class='c9'>Read our letter</div></article></body>")
    notice = "<div class='c8'>We moved</div>"
    pages = [page.format(k, notice if k % 3 == 0 else "").replace("<p>Yes.</p>", "<p>Yes.</p>" if k < 3 else "")
             for k in range(9)]
    assert texts_by_page(spark, pages) == [
        f"Title {k} Story {k} begins here {'Yes. ' if k < 3 else ''}It ends {k}" for k in range(9)]
    copies = ["<article><p>The same long story on each page</p><p>Its end</p></article>"] * 5
    assert texts_by_page(spark, copies) == ["The same long story on each page Its end"] * 5


def test_pages_without_article_elements(spark):
    """Title, lead and body are kept in page order; what lies beside them is not."""
    page = ("<body><div><p>Start</p></div><div class='post'><h1>Title {0}</h1><div class='lead'><p>Lead {0}</p></div>"
            "<div class='body'><p>Body {0} is the longest part</p><p>and goes on</p></div></div></body>")
    assert texts_by_page(spark, [page.format(k) for k in range(2)]) == [
        f"Title {k} Lead {k} Body {k} is the longest part and goes on" for k in range(2)]


def test_class_names_hide_no_article(spark):
    text = "<h1>Title {0}</h1><p>Story {0}</p>"
    around = ["<body class='single has-sidebar'>{}</body>", "<body class='sidebar'>{}</body>",
              "<div class='header-fixed'>{}</div>", "<article class='post category-social'>{}</article>",
              "<article class='social'>{}</article>", "<p>By me</p><div class='social'>{}<p>" + "and more " * 9 + "</p></div>"]
    for number, element in enumerate(around[:-1]):
        page = element.format(text.format(number) + "<div class='related'><p>Other</p></div>")
        assert wrappers.main_text(page, []) == f"Title {number} Story {number}"
    first, second = texts_by_page(spark, [around[-1].format(text.format(k)) for k in range(2)])
    assert "Title 0 Story 0 and more" in first and "Title 1 Story 1 and more" in second


@pytest.mark.parametrize("pages", [1, 2, 3, 8])
@pytest.mark.parametrize("page", [
    "<form>{nav}<article><h1>Pie {0}</h1>{recipe}</article><footer>Us</footer></form>",
    "<form>{nav}<div><h1>Pie {0}</h1>{recipe}</div></form>",
    "{nav}<main><h1>Pie {0}</h1><article>{recipe}</article></main>",
    "<header><p>Our site</p></header><article><header><h1>Pie {0}</h1></header>{recipe}<footer>Tags</footer></article>",
    "<div role='main'><h1>Pie {0}</h1><section>{recipe}</section></div><form><label>Name</label><input></form>",
])
def test_whole_articles(spark, page, pages):
    """Subheadings that repeat and titles beside the article are kept, however many pages a host has."""
    recipe = ("<h2>Ingredients</h2><ul><li>{0} eggs</li><li>salt</li></ul><form><select><option>1</option></select></form>"
              "<div class='steps'><h2>Method</h2><p>Stir {0} times.</p></div>")
    html = [page.replace("{recipe}", recipe).replace("{nav}", "<nav>Menu</nav>").format(k) for k in range(pages)]
    assert texts_by_page(spark, html) == [
        f"Pie {k} Ingredients {k} eggs salt Method Stir {k} times." for k in range(pages)]


def test_slots_find_titles_and_articles(spark):
    """Only the aligned pages tell the site's name from a title, and the article from texts around it."""
    page = ("<body>{1}<header><h1>{2}</h1></header><div class='c1'><p>Welcome to us</p></div>"
            "<div class='c2'><div class='c3'><p>Pie {0} is good</p></div><div class='c4'><p>It takes {0} eggs</p></div></div></body>")
    extra = "<div class='c1'><p>We moved</p></div>"
    site = texts_by_page(spark, [page.format(k, extra * (k % 2), "Our site") for k in range(4)])
    assert site == [f"Pie {k} is good It takes {k} eggs" for k in range(4)]
    titled = texts_by_page(spark, [page.format(k, extra * (k % 2), f"Pie {k}") for k in range(4)])
    assert titled == [f"Pie {k} Pie {k} is good It takes {k} eggs" for k in range(4)]


def tokens(html: str) -> list[wrappers.Token]:
    return wrappers.Page(html).tokens()


def test_wrapper_generalises():
    """Agreed texts stay, others become slots; more list items repeat, and an extra element is optional."""
    page = "<h1>{}</h1><ul>{}</ul>{}<div>Bye</div>"
    first = tokens(page.format("One", "<li>a</li><li>b</li>", ""))
    other = tokens(page.format("Two", "<li>a</li><li>b</li><li>c</li>", "<p>New</p>"))
    wrapper = wrappers.align(first, other)
    assert [(bool(token.text), bool(token.mark), token.often) for token in wrapper] == [
        (False, False, ""), (False, False, "+"), (True, True, "?"), (True, False, "")]
    assert wrappers.align(wrapper, first) == wrapper == wrappers.align(wrapper, other)
    assert wrappers.align(first, first) == [token._replace(blocks=()) for token in first]


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("bad.org", "/", "block"), ("good.org", "/", "allow")]


def test_url_rules_and_trust(spark):
    link = '<a href="http://{}/x">'
    pages = [
        (1, "HTTP://A.Example.NET/en/1?q#f", None, ("a.example.net", "/en/1", "example.net/en/", "allow")),
        (2, "http://x.net/en/", "", ("x.net", "/en/", "net/", "block")),
        (3, "http://x.net?q", "", ("x.net", "", None, "block")),
        (4, "no scheme", "", ("", "", None, "allow")), (5, None, "", ("", "", None, "allow")),
        (6, "http://bad.org/", "", ("bad.org", "/", "bad.org/", "block")),
        (7, "http://friend.com/", link.format("bad.org"), ("friend.com", "/", None, "block")),
        (8, "http://good.org/", link.format("Linked.com"), ("good.org", "/", "good.org/", "allow")),
        (9, "http://linked.com/", link.format("linked.com"), ("linked.com", "/", None, "allow")),
        (10, "http://internet/a", "", ("internet", "/a", None, "allow")),
    ]
    frame = spark.createDataFrame([page[:3] for page in pages], "page_id bigint, url string, html string")
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    rows = {row.page_id: row for row in host_trust.judge_urls(frame, rules).collect()}
    assert {k: tuple(row)[1:5] for k, row in rows.items() if k != 3} == {p[0]: p[3] for p in pages if p[0] != 3}
    assert rows[3].rule is None and rows[9].trust > 0 and rows[7].distrust > 0.5
    assert host_trust.judge_urls(frame.where("false"), rules).count() == 0
