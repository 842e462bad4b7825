import pytest

from sensorlake.llm.html_text import extract_text, page_text

PAGES = {
    "<p>One<p>two <b>bold</b>\n  text<br>next": "One\n\ntwo bold text\nnext",
    "<head><title>T</title><style>x{}</style></head><body>A<div>B</div>C<script>if (a<b) x()</script>": "A\nB\nC",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul><p>e": "- a\n- b\n  3. c\n  4. d\n\ne",
    "<table><caption>Sizes</caption><tr><th>Name<th>Size<tr><td>long name<td>1<tr><td>x<td>22</table>z": (
        "Sizes\nName      | Size\nlong name | 1\nx         | 22\n\nz"
    ),
    "a<span hidden>no</span><i style='color:red; DISPLAY : none'>no</i><!-- no -->b&amp;&lt;c&nbsp;": "ab&<c ",
    "<pre>x\n  y</pre>after": "x\n  y\n\nafter",
    "<table><tr><td>one<table><tr><td>in</table><td>two</table>": "one | two\n    |\nin  |",
    "</p></div>stray <b><i>x</b> y</i> & z <": "stray x y & z <",
    "": "",
    "so <math><semantics><mrow>\n <mi>x</mi>\n <mo>=</mo> <mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>x=\\frac</annotation></semantics></math>.": "so x=1 2.",
    "see<math display=block><mi>a</mi><mphantom><mi>b</mi></mphantom></math>there": "see\na\nthere",
    "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs>no<g><text>Jan<title>no</title></text><text>Feb <tspan>1</tspan><tspan x=0>cold</tspan></text></g></svg>": (
        "Jan Feb 1 cold"
    ),
    "<svg><foreignObject><p>boxed</p></foreignObject></svg>": "boxed",
    "Size<select><option>S<option selected>M<option>L</select>each": "Size M each",
    "<select><option disabled>pick<option label=One>1<option>2</select>": "One",
    "<select><option selected hidden>Choose<option>2</select>": "Choose",
    "Any of<select multiple><optgroup label=Warm><option>red<optgroup label=Cold><option>blue</select>": "Any of\nWarm\nred\nCold\nblue",
    "<a><svg/> Download</a> <math/>now": "Download now",
    "<svg><g/><text>A</text><path/><text/></svg>after<div/>all": "A after\nall",
    "<svg><foreignObject><div/>in</foreignObject></svg>out": "in\nout",
    "<p><svg><path>never closed<p>after": "after",
    "<svg><section>never closed<div>after": "after",
    "<head><title>T</title><meta charset=utf-8><font>all</font> <strong>shown</strong>": "all shown",
    "<head><link rel=x><noscript><img alt=no></noscript><custom-part>shown": "shown",
    "<body>one<head><title>T</title><body> two": "one two",
    "<dialog>no</dialog><dialog open>yes</dialog><details>no<summary>more</summary>no</details><details open><summary>a</summary>b</details>": "yes\nmore\na\nb",
    "<ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby><input value=no><input type=submit value=Send>": "漢kan Send",
    "a<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b><img alt=no></div>b": "a\nyes\nb",
    "<table><tr><th>City<th>Day<th>No<tr><td rowspan=2>Oslo<td>Mon<td>1<tr><td>Tue<td>2<tr><td colspan=2>all<td>3</table>": (
        "City | Day | No\nOslo | Mon | 1\n     | Tue | 2\nall  |     | 3"
    ),
    "<pre>a <math><mi>x</mi><annotation>no</annotation></math>\nb</pre>": "a x\nb",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert page_text(html) == PAGES[html]


@pytest.mark.parametrize("first", ["<td>Oslo", "<td rowspan=2>Oslo"])
def test_values_stay_under_their_headings(first):
    head = "<table><tr><th>City" + "".join(f"<th>a long heading {i}" for i in range(12))
    rows = f"<tr>{first}{'<td>' * 11}<td>5<tr>" + ("" if "rowspan" in first else "<td>Rome") + "<td>" * 11 + "<td>7"
    lines = page_text(f"{head}{rows}</table>").split("\n")
    assert [line.split("|")[12].strip() for line in lines] == ["a long heading 11", "5", "7"]
    assert len({line.rindex("|") for line in lines}) == 1


def test_deep_and_broken_pages():
    assert page_text("<div>" * 5000 + "deep" + "</div>" * 5000 + "end").split() == ["deep", "end"]
    assert page_text("<table><td>" * 300 + "x").split("|")[0].strip() == "x"


def test_hidden_parts_stay_hidden_at_any_depth():
    deep = "<div>" * 250
    assert page_text(f"{deep}a<script>var x</script><span hidden>no<span>no</span>no</span>b<br>c").split() == ["ab", "c"]
    assert page_text(f"{deep}a{'</div>' * 250}b").split() == ["a", "b"]


@pytest.mark.parametrize("page", [
    "<table><tr><td>" + "x" * 64_000 + "<td>y" + "<tr><td>a<td>b" * 5000,
    "<table>" + "<tr>" + "<td>wide cell" * 3000 + "<tr>" + "<td>a" * 3000 + "<td>" + "b<br>" * 3000,
    "<table>" + "<tr>" + "<td rowspan=999>c" * 3000 + "<tr><td>d" * 3000,
    "<table>" + "<tr><td colspan=999>e<td>f" * 5000,
    "<table><td>" * 190 + "g<br>" * 5000,
])
def test_text_stays_in_proportion_to_the_page(page):
    assert len(page_text(page)) < 12 * len(page)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "<p>a", 1), (1, None, "<p>a", 1), (2, "u", None, 2), (3, "v", "", None)], "page_id long, url string, html string, text int")
    assert sorted((r.page_id, r.text) for r in extract_text(rows).collect()) == [(1, "a"), (1, "a"), (2, ""), (3, "")]
    assert extract_text(rows.where("false")).count() == 0
