import pyarrow as pa
import pytest
from scrimlake.operators.markup import TEXT, attribute, each, first, nth, parse_html
from tests.support import collect_rows

# Synthetic pages, most of them deliberately malformed.
CASES = {
    "entities": (
        "<p>&nbsp;A&amp;B &#x27;&eacute;&apos; &amp;lt;</p>",
        first("p", TEXT),
        "A&B 'é' &lt;",
    ),
    "no entity across a tag": ("<p>&am<b>p;</b></p>", first("p", TEXT), "&amp;"),
    "comments and scripts": (
        "<p>a<!-- <p>b</p> --><script>'<p>c'</script>d</p>",
        each("p", TEXT),
        ["ad"],
    ),
    "open comment": ("<p>a</p><!-- <p>b</p>", each("p", TEXT), ["a"]),
    "less-than in text": ("<p>1 < 2 <3</p>", first("p", TEXT), "1 < 2 <3"),
    "quoting": (
        """<a x='1>"'><a X = 2 x=3><a x><a y="x=4">""",
        each("a", attribute("x")),
        ['1>"', "2", "", None],
    ),
    "omitted end tags": (
        "<table><tr><td>a<td>b<tr><td>c</table>d",
        each("tr", each("td", TEXT)),
        [["a", "b"], ["c"]],
    ),
    "nested table": (
        "<tr><td>a<table><tr><td>b</table>c<td>d",
        each("td", TEXT),
        ["abc", "b", "d"],
    ),
    "stray end tag": ("<p>a</span>b</p>c", first("p", TEXT), "ab"),
    "cut-off page": ("<div><p>a<a href='x", first("p", TEXT), "a"),
    "void and self-closed": (
        "<p><img>a<span/>b</p>",
        first("p", img=first("img", TEXT), span=first("span", TEXT)),
        {"img": "", "span": ""},
    ),
    "whole class names": (
        "<p class='ab'>1<p class='b\na'>2</p><p class='a'>3",
        each("p.a.b", TEXT),
        ["2"],
    ),
    "children only": (
        "<ul class=m><li>1</li><ol><li>2</li></ol></ul>",
        each("ul.m > li", TEXT),
        ["1"],
    ),
    "each element once": (
        "<div><div><a>1</a></div><a>2</a></div>",
        each("div a", TEXT),
        ["1", "2"],
    ),
    "attribute part": (
        "<a href=x>1</a><a href='/p-s/'>2</a>",
        each("a[href*=p-s]", TEXT),
        ["2"],
    ),
    "beyond the last": ("<a>1</a>", nth(1, "a", TEXT), None),
    "deep nesting": (
        "<div>" * 5000 + "a" + "</div>" * 5000 + "b",
        first("div", TEXT),
        "a",
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_parse_html_extracts_expected_value(spark, name):
    html, extractor, expected = CASES[name]
    pages_df = spark.createDataFrame([(7, html)], "page_id int, html string")
    assert collect_rows(parse_html(pages_df, found=extractor)) == [
        {"page_id": 7, "found": expected}
    ]


def test_parse_html_processes_large_batches_in_chunks(spark, monkeypatch):
    pages_df = spark.createDataFrame([], "page_id bigint, html string")
    monkeypatch.setattr(
        type(pages_df), "mapInArrow", lambda _, function, schema: function
    )
    texts = ["a" * size for size in (0, 3_000_000, *[400_000] * 10)]
    batch = pa.record_batch(
        {
            "page_id": range(len(texts)),
            "html": [text and f"<p>{text}" for text in texts],
        }
    )
    results = list(parse_html(pages_df, found=TEXT)(iter([batch])))
    assert max(map(len, results)) <= 3
    assert pa.Table.from_batches(results).to_pydict() == {
        "page_id": list(range(len(texts))),
        "found": texts,
    }
