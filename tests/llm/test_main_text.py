import pytest

from roadwatch.llm.main_text import align, main_text
from roadwatch.llm.page_blocks import page_blocks

SCHEMA = "page_id long, url string, html string, text string, host string"


def _texts(html):
    return [text for _, text, _ in page_blocks(html)[1]]


@pytest.mark.parametrize("html, texts", [
    ("", []),
    ("plain  text &amp; more", ["plain text & more"]),
    ("<p>one<p>two <b>bold<br>line</b> end</p>tail", ["one", "two bold line end", "tail"]),
    ("<nav>menu</nav><header>top</header><article><header><h1><a href=x>Head&eacute;</a></h1></header><p>a\n b&nbsp;c</p>"
     "<div class='comments'><p>reader</p></div><form>f</form></article><p>outside</p><footer>foot</footer>", ["Headé", "a b c"]),
    ("<div class='has-sidebar'><p>text</p><div id='left-sidebar'>x</div><div class='cookieNotice'>y</div><p hidden>z</p></div>", ["text"]),
    ("<script>var a='</p>';</script><style>p{}</style><!-- x --><ul><li>1<li>2</ul><table><tr><td>a<td>b<tr><td>c</table>", ["1", "2", "a b", "c"]),
    ("<p>never closed <a href='x'>link", ["never closed link"]),
    ("<div><span>a</div></span><p>b</b></p>c", ["a", "b", "c"]),
])
def test_blocks_of_a_page(html, texts):
    assert _texts(html) == texts


def test_deep_and_wide_pages_have_bounded_outlines():
    deep, wide = "<div>x" * 5000, "<div class='a1'><p>x</p></div>" * 5000
    assert _texts(deep) == _texts(wide) == ["x"] * 5000
    assert len(page_blocks(wide)[0]) < 300


def test_trees_match_as_many_elements_as_possible():
    frame = page_blocks("<div>a</div><h1>t</h1><div>b<p>c</p></div>")[0]
    less = page_blocks("<h1>t</h1><div>b<p>c</p><ul>d</ul></div>")[0]
    assert align(frame, frame) == ["0", "1", "2", "3", "4"]
    assert align(less, frame) == ["0", "2", "3", "4", "3/ul"]


def test_frame_of_a_host_is_left_out(spark):
    # Made-up pages without telling names: a slogan, links, an article of its own in each page, and a last line.
    def page(i):
        links = "".join(f"<div><a href='/{k}'>Story number {k}</a></div>" for k in range(i, i + 3))
        return f"<div>Daily paper</div><section>{links}</section><table><tr><td>Story {i}</table><p>It was day {i}.</p><p>Same end.</p><h5>All rights</h5>"

    rows = [(i, f"http://Paper.test/{i}", page(i), None, "x") for i in range(12)]
    rows += [(20, "http://other.test/", page(3), None, None), (21, None, None, None, None), (22, "no host", "", None, None),
             (None, "http://paper.test/1", page(1), None, None), (1, "http://paper.test/1", page(1), None, None)]
    found = main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    by_id = {r["id"]: r["text"] for r in found}
    for i in range(12):
        assert by_id[i] == f"Story {i}\nIt was day {i}.\nSame end."
    assert by_id[None] == by_id[1] and by_id[21] == by_id[22] == ""
    # A host's only page can't tell its frame.
    assert by_id[20] == "Daily paper\nStory 3\nIt was day 3.\nSame end.\nAll rights"
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_an_article_are_no_frame(spark):
    html = "<article><h1>Title</h1><p>Copied text.</p></article>"
    rows = [(i, "http://a.test/", html, None, None) for i in range(30)]
    rows += [(i, "http://a.test/", html.replace("text", f"text {i}"), None, None) for i in range(100, 102)]
    found = {r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"Title\nCopied text.", "Title\nCopied text 100.", "Title\nCopied text 101."}
