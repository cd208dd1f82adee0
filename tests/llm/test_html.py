"""Page text by host consensus. All pages are made up for the test."""

from __future__ import annotations

from starloom.llm import html

ARTICLE = "<p>First <b>bold</b>part &amp; more<br>next line.<p>Second   paragraph\n with &lt;tags&gt; and caf&eacute;."
TEXT = "First boldpart & more next line. Second paragraph with <tags> and café."


def page(body, wrap="<div class='post-{n} entry'>{}</div>", n=1):
    return (
        "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var x = '</p><p>no';</script></head>"
        "<body class=has-sidebar><header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav><!-- <p>old</p> -->"
        "<div class='ad box'>Buy now</div><div id=cookie-notice>We use cookies</div>"
        + wrap.format(body, n=n)
        + "<div class=sidebar-left><p>About the author of this long page, who writes many long pages</div>"
        "<form><p>Your name <input name=n> and a long explanation of what to enter here</form>"
        "<section id=comments><p>Reader comment which is much longer than the article itself, on and on</section>"
        "<footer>Imprint</footer>"
    )


def test_boilerplate_is_left_out():
    assert html.text_at(page(ARTICLE), [html.best_path(page(ARTICLE))]) == TEXT
    inner = page(ARTICLE, "<article><h1>Head</h1><div class=body>{}</div></article>")
    assert html.text_at(inner, [html.best_path(inner)]) == "Head " + TEXT


def test_hosts_vote(spark):
    links = "<div class=list><p>" + "plain teaser text that is longer than the article " * 4 + "</div>"
    rows = [(i, f"https://A.example.com/{i}", page(ARTICLE + f" {i}", n=i), "x") for i in range(9)]
    rows.append((9, "https://a.example.com/odd?x=1", page("<p>Short.", n=9) + links, "x"))
    rows.append((10, "http://b.example.com", page(ARTICLE, "<main>{}</main>"), "x"))
    rows += [(11, None, None, "x"), (12, "not an address", "", "x"), (13, None, "no markup at all", "x"), (None, None, "<p", "x")]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    got = html.extract_pages(pages).collect()
    assert len(got) == len(rows) + 1
    found = {r["id"]: r["text"] for r in got}
    assert found == {
        **{i: f"{TEXT} {i}" for i in range(9)}, 9: "Short.", 10: TEXT, 11: "", 12: "", 13: "no markup at all", None: "",
    }
    assert html.extract_pages(pages.limit(0)).count() == 0


def test_articles_without_article_element_are_whole(spark):
    texts = [" ".join(f"word{chr(97 + i)}{j}" for j in range(60)) for i in range(8)]
    head = "<div class=post><h1>{}</h1><div class=text><p>{}</div></div>"
    linked = "<div class=post><h1><a href=/x>{}</a></h1><div class=text><p>{}</div></div>"
    halves = "<div class=story><section class=first><p>{}</section><section class=second><p>{}</section></div>"
    rows, wanted = [], {}
    for i, text in enumerate(texts):
        cut = text.index(" ", len(text) * 2 // 5)
        for k, (wrap, parts) in enumerate([(head, ("Head", text)), (linked, ("Head", text)), (halves, (text[:cut], text[cut + 1 :]))]):
            body = wrap.format(*parts)
            assert html.text_at(page(body, "{}"), [html.best_path(page(body, "{}"))]) == " ".join(parts)
            foot = "<div class=bottom>Copyright 2020 Example</div>"
            rows.append((10 * k + i, f"http://h{k}.example.com/{i}", page(body + foot, "{}")))
            wanted[10 * k + i] = " ".join(parts)
            rows.append((100 + 10 * k + i, f"http://all.example.com/{k}/{i}", page(body + foot, "{}")))
            wanted[100 + 10 * k + i] = " ".join(parts)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["id"]: r["text"] for r in html.extract_pages(pages).collect()} == wanted


def test_very_long_and_broken_pages():
    assert html.text_at("<div>" * 3000 + "deep", ["/div" * 3000]) == "deep"
    assert len(html.text_at("<body>" + "<p>word " * 200_000, ["/body"]).split()) == 200_000
    assert html.text_at("<body><p>a<!-- open " + "<" * 50_000, ["/body"]) == "a"


def test_layouts_and_topics_named_like_asides_keep_their_text():
    for wrap in (
        "<article class='post category-social'><h1>Head</h1><svg class=i/>{}</article>", "<div class=elementor-widget><h1>Head</h1>{}</div>",
        "<div class='layout sidebar-right'><h1>Head</h1><div>{}</div></div>", "<div id=social-policy><h1>Head</h1>{}</div>",
    ):
        text = wrap.format(ARTICLE)
        source = f"<body><nav><a href=/>Home</a></nav>{text}<footer>Imprint</footer>"
        assert html.text_at(source, [html.best_path(source)]) == "Head " + TEXT
