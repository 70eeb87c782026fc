import tracemalloc

import pytest

from starmart.llm.main_text import extract_main_text, main_text

BODY = "Long sentences, with some points; they make up the article. " * 4
#: Pages made up for the tests.
PAGE = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-menu">
<header><h1>Site</h1></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice"><p>{BODY}</div><article><h1>A &amp; B</h1><p><b>{BODY}<br><p>Short   one.</p>
<ul><li>first<li>second &eacute;</ul><form><p>Name</p></form></article>
<section id="comments"><p>{BODY}</p></section><aside><p>{BODY}</p></aside><footer>&copy; us, 2020.</footer>"""


def test_article_alone_in_page_order():
    assert main_text(PAGE).split("\n\n") == ["A & B", BODY.strip(), "Short one.", "first", "second é"]


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("plain &lt;text&gt;", "plain <text>"), ("<p>a<p>b</p></div>", "a\n\nb"),
                                        ("<nav>only</nav>", ""), ("<p>cut off <b", "cut off"), ("<p>a<br>b<i>c</i></p>", "a bc"),
                                        ("<p>One, <span class=ad>two, </span>three.</p>", "One, three.")])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("page", [
    "<form id=aspnetForm><div class=header><p>Menu</div><div><p>{0}<p>{0}</div><div class=footer><p>Us.</div></form>",
    "<div class='elementor-widget text'><p>{0}</div><div class='elementor-widget text'><p>{0}</div><div class=comments><p>{0}<p>{0}<p>{0}</div>",
    "<div class=content-sidebar-wrap><main><p>{0}<p>{0}</main><div class=sidebar><p>{0}<p>{0}<p>{0}</div></div>",
    "<div class=no-sidebar><article><p>{0}<p>{0}</article></div><div class=related><article><p>{0}<p>{0}<p>{0}</article></div>",
    "<div><p>{0}<p>{0}</div><ol class=commentlist><li><article><p>{0}<p>{0}<p>{0}</article></ol>"])
def test_articles_in_parts_named_like_asides(page):
    assert main_text(f"<body>{page.format(BODY)}</body>") == "\n\n".join([BODY.strip()] * 2)


def test_paths_outweigh_links_without_marked_parts():
    links = "".join(f"<div><a>Link {i}</a></div>" for i in range(30))
    assert main_text(f"<body>{links}<div><div><p>{BODY}</p><p>{BODY}</p></div></div></body>") == "\n\n".join([BODY.strip()] * 2)


@pytest.mark.parametrize("mark", ["<![foo[bar]]>", "<![ x ]>", "<![1]>", "<![if IE]>", "<![CDATA[x]]>"])
def test_malformed_sections_are_skipped(mark):
    assert main_text(f"<p>{BODY}{mark}End.</p>").endswith("End.")


def test_deep_pages_take_memory_by_their_length():
    page = "<div><div class=ad><article>" * 5000 + BODY
    tracemalloc.start()
    assert main_text(page) == BODY.strip()
    assert tracemalloc.get_traced_memory()[1] < 50 << 20
    tracemalloc.stop()


def test_rows(spark):
    schema = "page_id long, url string, html string, text string"
    got = extract_main_text(spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)], schema)).collect()
    assert sorted(r.n_chars for r in got) == [0, *[len(main_text(PAGE))] * 2]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
