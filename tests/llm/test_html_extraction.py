"""Test main-text extraction on synthetic pages with layouts the decision tree was not trained on."""

import html
import re

import pytest
from pyspark.sql.functions import col, expr, lit

from pricetrail.llm import queries
from pricetrail.llm.decision_tree import Split, predict_with_tree
from pricetrail.llm.html_blocks import split_blocks
from pricetrail.llm.html_extraction import (
    FEATURES,
    extract_block_features,
    extract_main_text,
    labelled_blocks,
    train_block_tree,
)
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import generate_prose, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"

ARTICLE = [
    "A headline of six plain words",
    generate_prose(1, 60),
    "Yes.",
    "A subheading",
    generate_prose(2, 45),
    generate_prose(3, 25),
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*ARTICLE)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
BOILERPLATE_TEXT = generate_prose(9, 70)

LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><article>{BODY}</article><aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
    f'<body class="has-sidebar"><div id=menu>{MENU}</div><div class="post-body">{BODY}</div><div id="sidebar">{BOILERPLATE_TEXT}',
    f'<main><article>{BODY}<div class="adSlot">{BOILERPLATE_TEXT}</div><section id="comments"><article>{BOILERPLATE_TEXT * 30}</article>',
    f'<div class="cookie-notice">{BOILERPLATE_TEXT}</div><form id="whole-page">{MENU}<div class="content">{BODY}</div></form>',
    f'<div class="layout with-sidebar"><article>{BODY}<form><label>{BOILERPLATE_TEXT}</label></form></article><p>{BOILERPLATE_TEXT}</div>',
    f'<table><tr><td>{MENU}<td>{BODY}<tr><td><a href="#">Top</a><tr><td>Made by hand in 1999</table>',
    f"<nav>{MENU}</nav>{BODY}<div hidden>{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}</footer>",
    f"<article><header>{BODY}</header><p>More: <a href=x>Another story to read</a></p></article>",
    f'<article class="tag-social">{BODY}<p>Filed in: <a href=x>the longest category</a></article><aside>{BOILERPLATE_TEXT * 9}',
    BODY,
]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n\t b&nbsp;&amp;lt; &#x1F600;&copy <b>bo</b>ld", ["a b &lt; 😀© bold"]),
        ("one<br>two<br> <BR/>three<hr>four", ["one two", "three", "four"]),
        (
            '<title>no</title><script>x = "</p>"</script><STYLE>p{}</STYLE ><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<p title="a > b">1 < 2</p><svg/>ok<select><option>no</select><button>no</button>',
            ["1 < 2", "ok"],
        ),
        ('<p style="display: none">no<p>yes</b></div><script>never closed', ["yes"]),
        ("<li><b>one<li>two</ul>cut <a href='", ["one", "two", "cut"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<" * 3, ["deep<<<"]),
    ],
    ids=lambda value: repr(value)[:20],
)
def test_split_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_extracts_article_without_boilerplate(spark):
    extracted_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, [(n, "u", page) for n, page in enumerate(LAYOUTS)])
    )
    text = "\n\n".join(ARTICLE)
    assert rows(extracted_df, "page_id", "text", "n_chars") == [
        (n, text, len(text)) for n in range(len(LAYOUTS))
    ]


def test_extracts_full_articles_from_sample_pages(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<b>|<br>", " ", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = rows(queries.read_table(spark, data_dir, "pages"), "page_id", "html")
    expected = [(page_id, extract_article(page)) for page_id, page in pages]
    assert rows(queries.html_extraction(spark, data_dir), "page_id", "text") == expected


def test_cross_validation_accuracy_on_labelled_pages(spark):
    blocks_df = labelled_blocks(spark).withColumn(
        "fold", expr("pmod(hash(page_id), 4)")
    )
    num_correct = 0
    for fold in range(4):
        tree = train_block_tree(blocks_df.filter(col("fold") != fold))
        predicted = predict_with_tree(tree, {name: col(name) for name in FEATURES})
        num_correct += blocks_df.filter(
            (col("fold") == fold) & (predicted == col("is_main"))
        ).count()
    assert num_correct >= 0.85 * blocks_df.count()


def test_trains_tree_on_custom_labels(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (
                1,
                "u",
                "<p>skip<p>take<p><a href=x>link</a><p>skip<p>take<p><a href=x>link</a>",
            )
        ],
    )
    tree = train_block_tree(
        extract_block_features(pages_df).withColumn("is_main", col("text") == "take")
    )
    assert tree == Split("next_link_density", 0.5, False, True)
    assert rows(extract_main_text(pages_df, tree), "text") == [("take\n\ntake",)]


def test_handles_edge_case_rows_and_extra_columns(spark):
    records = [(None, None, None), (1, "u", ""), (1, "u", ""), (2, "u", MENU)]
    records.append((3, "u", f"<article>{'<p>Go on.' * 50_000}"))
    extracted_df = extract_main_text(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, records)).withColumn(
            "text", lit(1)
        )
    )
    assert rows(extracted_df, "page_id", "n_chars") == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 8 * 50_000 - 2),
    ]
    assert rows(extract_main_text(make_df(spark, PAGES_SCHEMA, []))) == []
