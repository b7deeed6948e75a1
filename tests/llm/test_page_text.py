from examflow.llm.page_text import extract_text, parse_page, text_in_slot

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<div class="cookie-notice">We use cookies</div><header><h1>Site</h1></header><nav><ul><li>Home</li></ul></nav>
<!-- <p>hidden</p> -->%s<div id="comments"><p>First!</p></div><aside>More</aside>
<form><p>Your name</p></form><footer>&copy; us</footer></body></html>"""


def text(source):
    return text_in_slot(parse_page(source), None)


def test_single_pages():
    article = '<article><h1>Head &amp;amp;</h1><p><b>One<br>two<p>three &lt;3 \n four</p><div class="ad">Buy</div><p>é&#233;</p></article>'
    assert text(PAGE % article) == "Head &amp;\nOne two\nthree <3 four\néé"
    assert text(PAGE % '<div class="post"><h2>A</h2><p>' + "long text " * 20 + "</p></div>").startswith("A\nlong text")
    assert text("just text") == "just text"
    assert text("") == "" and text("<p>a < b</p>") == "a < b"
    assert text('<article><p>x<a title="a>b">y</a></p>') == "xy"


def test_template_of_a_host(spark):
    # Only the host's other pages show that the first box is the article and the second is not.
    box = '<div class="a"><p>%s</p></div><div class="b"><p>%s</p></div>'
    rows = [(i, f"http://x.example/{i}", PAGE % (box % (f"story {i} " * 60, "tags")), 1) for i in range(8)]
    rows += [(8, "http://x.example/8", PAGE % (box % ("brief", "tags and more tags")), 1)]
    rows += [(9, None, None, 1), (10, "http://y.example", "", 1), (10, "http://y.example", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, slot int")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    assert got[3].text == ("story 3 " * 60).strip() and got[3].n_chars == len(got[3].text)
    assert got[8].text == "brief"
    assert got[9].text == got[10].text == "" and extract_text(pages).count() == len(rows)
    assert extract_text(pages.limit(0)).collect() == []
