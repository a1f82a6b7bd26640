"""Test text extraction on synthetic pages that are not in the decision tree's training data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seclog.llm import extraction
from seclog.llm.html_blocks import split_blocks
from tests.llm.corpora import random_text, table, with_conflicting_columns

ARTICLE_BLOCKS = [
    "The Big Story",
    random_text(1, 45),
    "Yes.",
    random_text(2, 70),
    random_text(3, 28),
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}" for block in ARTICLE_BLOCKS[1:]
)
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
BOILERPLATE_HTML = f"<p>{random_text(4, 50)}</p>"

LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}<footer>By Ann</footer>"
    f"</article><section id=comments><article>{BOILERPLATE_HTML}</article></section></main>"
    f"<aside>{BOILERPLATE_HTML}</aside><footer>{BOILERPLATE_HTML}</footer>",
    f"<body class=has-sidebar><div class=cookieBanner>{BOILERPLATE_HTML}</div><div class='post tag-social'>"
    f"{ARTICLE_HTML}<div class=ad-slot>{BOILERPLATE_HTML}</div></div><div class=x>{BOILERPLATE_HTML}</div></body>",
    f"<form><div>{MENU_HTML}</div><div id=content>{ARTICLE_HTML}<form>Your name <input></form></div></form>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>Copyright 2020 Some Site</div>",
    f"<div class=a>{MENU_HTML}{BOILERPLATE_HTML}</div><div class=b>{ARTICLE_HTML}</div><div class=c>{BOILERPLATE_HTML * 2}</div>",
    f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_HTML}</div></div>",
    f"<table><tr><td class=menu>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td class=footer>{BOILERPLATE_HTML}</table>",
    f"<title>Site</title><script>x = '<p>{random_text(5, 40)}'</script><div hidden>{BOILERPLATE_HTML}</div>{ARTICLE_HTML}",
]


@pytest.fixture(scope="module")
def tree(spark):
    return extraction.train_tree(extraction.load_labelled_blocks(spark))


def create_pages_df(spark, html_pages):
    return with_conflicting_columns(
        table(spark, enumerate(html_pages), page_id="int64", html="string")
    )


def extract_texts(spark, tree, html_pages):
    rows = sorted(
        extraction.extract_text(create_pages_df(spark, html_pages), tree).collect()
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


def test_extracts_same_article_from_every_layout(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == ["\n\n".join(ARTICLE_BLOCKS)] * len(
        LAYOUTS
    )


def test_handles_edge_case_pages(spark, tree):
    paragraphs = [random_text(n, 30) for n in range(3000)]
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "no markup at all": "no markup at all",
        "<article><p> a&amp;b\n &lt;i&gt; <b>b</b>e<br>&#x1F600;<br><br>c": "a&b <i> be 😀\n\nc",
        "<article><![oops]><!-- <p>no --></div></p>1 < 2": "1 < 2",
        "<article>" + "<div>" * 5000 + "deep": "deep",
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    assert extract_texts(spark, tree, [*cases, *cases]) == 2 * [*cases.values()]


def test_tree_trains_on_custom_labels(spark):
    blocks_df = extraction.extract_blocks(create_pages_df(spark, LAYOUTS))
    menu_tree = extraction.train_tree(
        blocks_df.withColumn("is_main", col("link_words") > 0)
    )
    assert extract_texts(
        spark, menu_tree, [f"<p><a href=/>Home</a>{BOILERPLATE_HTML}"]
    ) == ["Home"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;='\" ?", "p", "li", "td", "a", "script", "<br>"])
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    for block in split_blocks("".join(fragments)):
        assert (
            block.text == block.text.strip()
            and 0 <= block.link_words <= block.words > 0
        )
