import re

import pytest

from restock.llm.html_text import extract_text, main_text

PARAGRAPH = "This is the text of an article, and it is long enough to be found by its words in the page."


@pytest.mark.parametrize("html, expected", [
    (None, ""), ("", ""), ("   ", ""), ("<html><body></body></html>", ""),
    (f"<nav><a href=x>Home</a></nav><article><h1>A&amp;B</h1><p>{PARAGRAPH}</p><p>Yes.</p></article><footer>The end of it</footer>",
     f"A&B {PARAGRAPH} Yes."),
    (f'<article><header><h1>Title</h1></header><p>{PARAGRAPH}<aside>Read this too</aside><p>un\n<b>b</b>roken&nbsp;&lt;p&gt;</article>',
     f"Title {PARAGRAPH} un broken <p>"),
    (f'<div class="cookie-notice"><p>{PARAGRAPH}</p></div><article><p>One</p><form>Name <input></form>'
     f'<div class="comments"><p>{PARAGRAPH}</p></div></article>', "One"),
    (f'<script>var t="</p><article>no";</script><style>p{{}}</style><article>x<br>y<!-- no --> z</article>', "x y z"),
    ("<article><p>ONE!! TWO!! | THREE### %%% 1 2 3 4 5 6 7 8 9 10 11 12 13</p><p>last", "ONE!! TWO!! | THREE### %%% 1 2 3 4 5 6 7 8 9 10 11 12 13 last"),
    (f"<body><ul><li><a href=a>Home page of the site</a></li><li><a href=b>About</a></li></ul><h2>Head</h2>"
     f"<p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p></body>", f"Home page of the site About Head {PARAGRAPH} Short. {PARAGRAPH}"),
    (f"<div id=main><p>{PARAGRAPH}</p></div><div class=sidebar><p>{PARAGRAPH}</p></div>", PARAGRAPH),
])
def test_main_text(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize("before, inside", [
    ("<nav><ul>" + "<li>Item" * 100 + "</ul></nav>", ""), ("<select>" + "<option>Item" * 100 + "</select>", ""),
    ("<footer>" + "<p>Item" * 100 + "</footer>", ""), ("<nav>" + "<div>" * 100 + "</nav>", ""),
    ("<head><title>Title</title>", ""), ("<p>Before", "</p>"), ("<ul><li>", "<ul></li></ul>"),
    ("", "".join(f"<p>{i}" for i in range(100))),
])
def test_end_tags_left_out(before, inside):
    page = f"{before}<div><article>{inside}<p>{PARAGRAPH}</article><p>{PARAGRAPH}</div>"
    assert main_text(page) == " ".join([*re.findall("[0-9]+", inside), PARAGRAPH])


@pytest.mark.parametrize("html, expected", [
    (f'<div class="layout has-sidebar"><article><p>{PARAGRAPH}</p></article><div class=sidebar><p>{PARAGRAPH}</div></div>', PARAGRAPH),
    (f'<div class="layout has-sidebar"><p>{PARAGRAPH}</p><div class=sidebar><p>{PARAGRAPH}</div></div>', PARAGRAPH),
    (f'<article><div class="entry-header"><h1>Title</h1></div><p>{PARAGRAPH}</p></article>', f"Title {PARAGRAPH}"),
    (f'<main><h1>Title</h1><div class="side-by-side"><article>{PARAGRAPH}</article></div></main>', f"Title {PARAGRAPH}"),
    (f'<article>One</article><div class="related"><article>{PARAGRAPH}</article></div>', "One"),
    (f'<main><p>{PARAGRAPH}</p><div class="related"><article>Two</article></div></main>', PARAGRAPH),
    (f'<div class="page-header"><p>{PARAGRAPH}</p></div><p>{PARAGRAPH} End.</p>', f"{PARAGRAPH} End."),
    (f'<div class="has-sidebar"><main></main><p>{PARAGRAPH}</p></div>', PARAGRAPH),
])
def test_names_alone_do_not_discard_the_text(html, expected):
    assert main_text(html) == expected


ROW = "Model Width Height Depth Weight Colour Price K1 20 30 40 5 red 99"


@pytest.mark.parametrize("html, expected", [
    (f'<form id="aspnetForm"><nav>Home</nav><article><h1>Title</h1><p>{PARAGRAPH}</p><form>Name</form></article></form>',
     f"Title {PARAGRAPH}"),
    (f'<form><p>{PARAGRAPH}</p><div class=sidebar><p>{PARAGRAPH}</p></div></form>', PARAGRAPH),
    (f'<article><h1>Title</h1><div class="elementor-widget"><p>{PARAGRAPH}</p></div><div class="elementor-widget">'
     f'<p>{PARAGRAPH}</p></div><div class="share">Share</div></article>', f"Title {PARAGRAPH} {PARAGRAPH}"),
    (f'<article><h1>Title</h1><div class="side"><p>{PARAGRAPH}</p></div></article>', f"Title {PARAGRAPH}"),
    (f'<article><h1>Title</h1><p>{PARAGRAPH}</p><div class="widget">Tags</div></article>', f"Title {PARAGRAPH}"),
    ("<nav>Menu</nav><ul><li><a href=x>Home</a></ul><p>Hello there.</p><p>All is well.</p><footer>End</footer>",
     "Hello there. All is well."),
    (f"<p>{PARAGRAPH}</p><table><tr><td>{ROW}</td></tr></table><p>{PARAGRAPH}</p>", f"{PARAGRAPH} {ROW} {PARAGRAPH}"),
    (f"<p>{PARAGRAPH}</p><table><tr><td>{ROW}</td></tr></table>", PARAGRAPH),
    (f"<p>{PARAGRAPH} 1 < 2</p>and <a href=", f"{PARAGRAPH} 1 < 2 and"),
])
def test_common_layouts_keep_their_text(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize("text, short", [
    ("Сегодня утром жители города собрались на площади, чтобы обсудить новый план строительства дорог и мостов.", "Да."),
    ("Dzisiaj rano mieszkańcy miasta zebrali się na placu, aby omówić nowy plan budowy dróg i mostów w okolicy.", "Tak."),
    ("今天早上，市民们聚集在广场上，讨论新的道路和桥梁建设计划，市长回答了大家提出的许多问题，并感谢所有人的参与。", "好。"),
    ("今朝、市民は広場に集まり、新しい道路と橋の建設計画について話し合い、市長は多くの質問に丁寧に答えました。", "はい。"),
])
def test_languages_without_stop_words(text, short):
    links = f"<ul><li><a href=x>{text}</a></li></ul>"
    page = f"<nav>{PARAGRAPH}</nav><div>{links}</div><div><p>{text}</p><p>{short}</p><p>{text}</p></div>"
    assert main_text(page) == f"{text} {short} {text}"


def test_time_grows_with_the_page_only():
    page = "<i>" * 100_000 + "<b>" * 100_000 + "</i>" * 100_000 + "<div>" * 100_000 + "</section>" * 100_000
    assert main_text(f"{page}<article>{PARAGRAPH}</article>") == PARAGRAPH


@pytest.mark.parametrize("part", ["<a ", "<a href='", "<!--", "</p ", "<![", "<?x "])
def test_unfinished_tags_take_no_longer_than_others(part):
    assert main_text(f"<article>{PARAGRAPH}</article>" + part * (1_000_000 // len(part))) == PARAGRAPH


def test_every_page_gets_a_row(spark):
    rows = [(1, "u", f"<article>{PARAGRAPH}</article>", "x")] * 2 + [(None, None, None, "x")]
    rows += [(3, "u", "<article>" + f"<p>{PARAGRAPH}</p>" * 20_000 + "</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in got) == [
        (0, 0), (1, len(PARAGRAPH)), (1, len(PARAGRAPH)), (3, 20_000 * (len(PARAGRAPH) + 1) - 1)]
    assert extract_text(pages.where("false")).count() == 0
