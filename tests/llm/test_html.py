"""Rendered pages. The pages are made up for the test."""

from marque.llm.html import extract_text, visible_text


def test_blocks_and_hidden_parts():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
      <script>var t="</p>";</script><h1>Über  uns</h1><p>One <b>bold</b>
      line<br>next<p>Two &amp; three<div hidden>no</div><div style="display: none">no</div><div>Four</div></body>"""
    assert visible_text(page) == "Home\n\nÜber uns\n\nOne bold line\nnext\n\nTwo & three\n\nFour"


def test_head_without_end_tag():
    assert visible_text("<html><head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<head>\n<meta charset=utf-8><script>x</script>\nHello <b>you</b>") == "Hello you"
    assert visible_text("<head><noscript><img src=x></noscript><style>p{}</style></head>Hello") == "Hello"


def test_self_closed_drawings_and_formulas():
    assert visible_text("<p>a <svg/>b <math />c <svg><path/><text>no</text></svg>d</p>") == "a b c d"


def test_lists():
    assert visible_text("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z") == "- a\n- b\n  1. x\n  2. y\n\nz"


def test_tables_are_aligned():
    page = "<table><tr><th>Name<th>Size<tr><td>Alpha<td>1<tr><td>B<td>22</table>"
    assert visible_text(page) == "Name   Size\nAlpha  1\nB      22"


def test_tables_keep_text_in_odd_places():
    assert visible_text("<table><tr><td>a</td><form><td>b</td></form></tr><tr><td>c<td>d</table>") == "a  b\nc  d"
    assert visible_text("<table><form><tbody><tr><td>a<td>b</tbody></form></table>") == "a  b"
    assert visible_text("<table><tr><td>a<tbody><tr><td>b</table>") == "a\nb"
    assert visible_text("<table><tr>note<td>a</td><div>more</div></tr></table>") == "note\nmore\na"
    assert visible_text("<div><tbody><tr><td>a</td></tr></tbody></div>") == "a"
    assert visible_text("<table><tbody><template><tr><td>no</td></tr></template><tr><td>a<noscript><td>no</noscript></table>") == "a"
    assert visible_text("<pre><table>\n<tr>\n  <td>a</td>\n</tr></table></pre>") == "a"


def test_pre_keeps_its_lines():
    assert visible_text("<p>a</p><pre>x\n  y</pre>") == "a\n\nx\n  y"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "a < b"), (4, "<div>" * 5000 + "deep"), (None, "<p>x"), (5, "</p></table><td>y"), (5, "<!-- open"), (6, "w " * 50000)]
    got = extract_text(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, html string, text int")).collect()
    assert [(r.page_id, r.text) for r in got[:6]] == [(1, ""), (2, ""), (3, "a < b"), (4, "deep"), (None, "x"), (5, "y")]
    assert got[7].text == ("w " * 50000).strip()
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
