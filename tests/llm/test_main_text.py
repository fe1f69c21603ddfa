"""Test article extraction on synthetic pages with known article text."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from meterhouse.llm.dom import Page
from meterhouse.llm.main_text import DensityTree, extract_main_text
from tests.compare import explain_plan, collect_tuples
from tests.llm.samples import prose

TITLE = "A plain title"
BODY = [prose(1, 90), "Short one.", prose(2, 60), prose(3, 110)]
ARTICLE = " ".join([TITLE, *BODY])
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in BODY),
    "first": "".join(f"<p>{text}</p>" for text in BODY[:2]),
    "second": "".join(f"<p>{text}</p>" for text in BODY[2:]),
    "lines": "<br><br>".join(BODY),
    "divs": "".join(f"<div>{text}</div>" for text in BODY),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(10, 22))
    + "</ul>",
    "blurb": prose(30, 14),
    "talk": "".join(
        f'<div><a href="/u">reader</a><p>{prose(n, 200)}</p></div>'
        for n in range(40, 46)
    ),
    "chat": "".join(
        f'<div><a href="/u">reader</a><p>{prose(n, 25)}</p><a href="#">Reply</a></div>'
        for n in range(4)
    ),
}

LAYOUTS = {
    "declared": "<header><h1>Site</h1>{links}</header><main><article><header>{title}</header>{body}"
    "<footer>{blurb}</footer></article><section id='comments'>{talk}</section></main><aside>{blurb}</aside>",
    "named": "<div class='top-menu'>{links}</div><div class='cookieNotice'>{blurb}</div><div class='with-sidebar'>"
    "<div class=post>{title}{first}<div class='ad'>{blurb}</div>{second}</div><div id=sidebar>{blurb}</div></div>",
    "names about the page": "<div class='post has-ads tag-cookies'><h2>A plain title</h2>{body}</div>"
    "<div class=replies>{talk}</div>",
    "nameless": "<div>{links}</div><div>{blurb}</div><div><div>{title}{body}</div><div>{links}</div></div>"
    "<div>{blurb} <a href=/terms>Terms</a></div>",
    "meaningless names": "<div class=a1>{links}</div><div class=b2><div class=c3>{title}<div class=d4>{body}</div>"
    "</div><div class=e5>{chat}</div></div><div class=f6><p>{blurb}</p></div>",
    "title in its own block": "<div>{links}</div><div><div class=a>{title}</div><div class=b>{body}</div></div>",
    "split by an advert": "<div class=x>{title}{first}</div><div class=y>{blurb}</div><div class=x>{second}</div>",
    "sections": "<div>{links}</div><div>{title}<section>{first}</section><section>{second}</section></div>",
    "table": "<table><tr><td colspan=2>{blurb}<tr><td>{links}<td>{title}<font>{lines}</font><tr><td>{blurb}</table>",
    "blocks for paragraphs": "<div>{links}</div><div>{title}{divs}</div><div>{links}</div>",
    "flat": "{links}{title}{body}<form><label>{blurb}</label><input><button>Send</button></form>{links}",
    "inside a form": "<form><div>{links}</div><div>{title}{first}<div>{links}</div>{second}</div></form>",
    "more comments than article": "<div>{title}{body}</div><div class='comment-list'>{talk}</div>",
    "unnamed comments": "<article>{title}{body}</article><div>{talk}</div>",
    "comments under a heading": "<div>{title}{body}</div><div><h3>Comments (6)</h3>{talk}</div>",
    "thread in the article": "<article>{title}{body}<section><h3>4 replies</h3>{chat}</section></article>",
    "comments as articles": "<article>{title}{body}<article><p>{blurb}</article></article><article>{talk}</article>",
    "run-together names": "<div>{title}{body}<ol class=commentlist><li>{blurb}</ol><div class=topnav>{blurb}</div>"
    "<div aria-label=Advertisement>{blurb}</div></div>",
    "named article header": "<div><div class=entry-header>{title}</div><div class=entry-content>{body}</div></div>",
    "two headers": "<header><h1>Site</h1></header><div><header>{title}</header>{body}</div>",
    "roles": "<div role=main>{title}{body}</div><div>{talk}</div>",
    "unclosed menu, no article": "<nav>{links}<div>{title}{body}</div><footer><p>{blurb}",
    "unclosed menu": "<nav>{links}<article>{title}{body}<p hidden>{blurb}<p style='display: none'>{blurb}<a hr",
}


def main_text(page: str) -> str:
    return DensityTree(Page(page)).main_text()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>var p = '</p>';</script></head>"
    assert main_text(head + LAYOUTS[layout].format(**PARTS)) == ARTICLE


@pytest.mark.parametrize("paragraphs", [10, 300])
@pytest.mark.parametrize(
    "block", ["<div class=x>{}</div>", "<div><div class=x>{}</div></div>"]
)
def test_keeps_short_section_of_unevenly_split_article(block, paragraphs):
    body = [prose(100 + n, 90) for n in range(paragraphs)]
    closing = prose(8, 100)
    parts = [
        PARTS["title"] + "".join(f"<p>{text}</p>" for text in body),
        f"<p>{closing}</p>",
    ]
    page = PARTS["links"] + f"<div class=y>{PARTS['blurb']}</div>".join(
        map(block.format, parts)
    )
    assert main_text(page) == " ".join([TITLE, *body, closing])


def test_decodes_html_entities_and_only_block_and_br_tags_separate_words():
    page = "<p>Fish &amp; <b>ch</b>ips&#33;\n\t&lt;p&gt; <a href=x>caf&eacute;</a><!-- no --><p>1 < 2<br>R&D<li>AT&T"
    assert main_text(page) == "Fish & chips! <p> café 1 < 2 R&D AT&T"


def test_decodes_very_long_numeric_entities_like_a_browser():
    assert (
        main_text(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};")
        == "\ufffd A \ufffd"
    )


def test_keeps_article_section_titled_comments():
    page = "<div>{title}{first}<h2>Comments</h2>{second}</div>".format(**PARTS)
    assert main_text(page) == " ".join([TITLE, *BODY[:2], "Comments", *BODY[2:]])


def test_links_reduce_text_density():
    tree = DensityTree(Page(f"<div>{BODY[0]}</div><div><a href=x>{BODY[0]}</a></div>"))
    assert tree.density[1] > 10 * tree.density[2]
    assert tree.density_sum[0] == pytest.approx(tree.density[1] + tree.density[2])


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <!-- <? & &# " p div td table a nav svg script x'.split()
            + [" "]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_deeply_nested_long_and_duplicate_pages(spark):
    long_text = prose(5, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav><footer>End</footer>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
        ("<p>" + long_text.replace(". ", ".<p>"), long_text),
    ]
    pages_df = spark.createDataFrame(cases, "html string, wanted string").selectExpr(
        "*", "1 AS text"
    )
    result_df = extract_main_text(pages_df)
    assert collect_tuples(result_df.selectExpr("text = wanted")) == [(True,)] * len(
        cases
    )
    assert (
        "Exchange" not in explain_plan(result_df)
        and extract_main_text(pages_df.limit(0)).collect() == []
    )


def extract_article(page: str) -> str:
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        ).split()
    )


def test_extracts_articles_by_density_without_semantic_markup(city):
    pages = pq.read_table(f"{city}/pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        main_text(stripped) == extract_article(page)
        for stripped, page in zip(stripped_pages, pages)
    ) >= 0.97 * len(pages)
