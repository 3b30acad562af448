import pytest
from pyspark.sql import functions as F

from everwas.llm.html_blocks import extract_text_blocks
from everwas.llm.main_text import (
    extract_main_text,
    labelled_blocks,
    train_block_classifier,
)
from tests.building import create_df

# All pages are synthetic test data.
LONG_PARAGRAPH = " ".join(["The river rose again and the ferry stayed in port."] * 8)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Contact")
)
PAGE_CASES = {
    f"""<!DOCTYPE html><head><title>Ferry</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header>Daily Paper</header><nav><ul>{MENU_HTML}</ul></nav><div class="cookie-bar">{LONG_PARAGRAPH}</div>
    <article><header><h1>Ferry &amp; flood</h1></header><p><b>It\n\t rained.<br><p>{LONG_PARAGRAPH}</p><!-- note -->
    <div class="ad">Buy boats</div><p>See <a href="/map">the map</a> for a<i>ll</i> rou&#x74;es &lt;now&gt;.</p><p>Oh.
    <form><label>Name</label><input><button>Send</button></form><p hidden>Secret</p>
    <section id="comments"><article><div class="content">{LONG_PARAGRAPH}</div></article></section></article>
    <aside>{LONG_PARAGRAPH}</aside><div>{LONG_PARAGRAPH}</div><footer>&copy; Paper""": [
        "Ferry & flood",
        "It rained.",
        LONG_PARAGRAPH,
        "See the map for all routes <now>.",
        "Oh.",
    ],
    f"""<div><ul>{MENU_HTML}</ul></div><div>Best prices on boats today</div>
    <div><h2>Ferry</h2><p>{LONG_PARAGRAPH}</p><p>Short.</p>{LONG_PARAGRAPH}<br> <br>One<br>line</div><div>Made by hand</div>""": [
        "Ferry",
        LONG_PARAGRAPH,
        "Short.",
        LONG_PARAGRAPH,
        "One line",
    ],
    f"<form><div><ul>{MENU_HTML}</ul></div><div id='mainContent'><p>Wrapped.</p></div></form>": [
        "Wrapped."
    ],
    f'<div class="main-logo">Paper</div><div><p>{LONG_PARAGRAPH}</p></div>': [
        LONG_PARAGRAPH
    ],
    "<main>" + "<div><p>Deep." * 5000: ["Deep."] * 5000,
    "</p></div>Plain words &amp;amp; nothing else": ["Plain words &amp; nothing else"],
    f"<ul>{MENU_HTML}</ul>": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(labelled_blocks(spark))


def test_extracts_only_article_text_from_unseen_pages(spark, classifier):
    pages_df = create_df(
        spark, [(html,) for html in [*PAGE_CASES, *PAGE_CASES]], "html string"
    ).coalesce(2)
    pages_df = pages_df.withColumns({"blocks": F.lit("mine"), "text": F.lit(1)})
    rows = extract_main_text(pages_df, classifier).collect()
    assert [(row.text, row.blocks) for row in rows] == [
        ("\n\n".join(blocks), "mine") for blocks in PAGE_CASES.values()
    ] * 2
    assert extract_main_text(pages_df.limit(0), classifier).collect() == []


def test_blocks_include_word_and_link_word_counts():
    blocks = extract_text_blocks(
        '<div><p>one <a href="x">two three</a><h3>four</h3></div><nav>five<![odd]></nav>'
    )
    assert [tuple(block) for block in blocks] == [
        ("one two three", 3, 2, 2, False, "unmarked"),
        ("four", 1, 0, 2, True, "unmarked"),
        ("five", 1, 0, 1, False, "furniture"),
    ]


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "<script>", "</", "<![", "<b>", "</i>"]
)
def test_parses_unterminated_markup_in_single_pass(opening):
    blocks = extract_text_blocks(f"<p>Kept &#{'9' * 5000};</p>{opening * 100_000}")
    assert [block.text for block in blocks] == ["Kept \N{REPLACEMENT CHARACTER}"]


def test_classifier_learns_from_adjacent_block_features(spark):
    rows = [
        (page, position, 2, 2 * (position == page), 4, False, "unmarked")
        for page in range(5)
        for position in range(7)
    ]
    schema = "page int, position int, words int, link_words int, container_words int, heading boolean, region string"
    training_df = create_df(spark, rows, schema).withColumn(
        "main", F.expr("position = page + 1")
    )
    page_df = create_df(
        spark, [('<p>a b<p><a href="x">c d</a><p>e f<p>g h',)], "html string"
    )
    assert (
        extract_main_text(page_df, train_block_classifier(training_df)).first().text
        == "e f"
    )
