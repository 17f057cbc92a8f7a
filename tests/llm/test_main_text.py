"""Tests for HTML block splitting, LSTM gradients, and main text extraction from handwritten layouts."""

import re
from html import unescape

import numpy as np
import pytest

from caregrid.llm import queries
from caregrid.llm.html_blocks import split_blocks
from caregrid.llm.lstm import BidirectionalLstm
from caregrid.llm.main_text import extract_main_text, train_labeller
from caregrid.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpora import sentence, add_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    collect_tuples,
)

TITLE, FIRST, SECOND, THIRD = sentence(1, 6), *(
    f"{sentence(seed, 45)}." for seed in (2, 3, 4)
)
NOISE = f"{sentence(5, 40)}."
SHORT = sentence(6, 5)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"

LAYOUTS = {
    "landmarks": f"""<body><header><h1>Site</h1><p>{SHORT}</p></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments"><h2>Comments</h2><p>{NOISE}</p><p>{NOISE}</p></section></main>
        <aside><p>{NOISE}</p></aside><form><p>{SHORT}</p><button>Send</button></form><footer><p>{NOISE}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBanner"><p>{NOISE}</p></div><div class="top-menu">{LINKS}
        </div><div class="row"><div class="post-content">{BODY}</div><div class="sidebar"><p>{NOISE}</p></div></div>
        <div class="comment-list"><div class="comment"><p>{NOISE}</p></div></div><div id="footer">{SHORT}</div>""",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="ad">{SHORT}</div><p>{SECOND}
        <aside>{NOISE}</aside><p>{THIRD}<div class="share">{LINKS}</div><div class="comments"><p>{NOISE}</div>
        </article>""",
    "unmarked": f"<body><div>{LINKS}</div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div><div>© {SHORT}</div></body>",
    "table": f"<body><table><tr><td>{LINKS}<td>{BODY}<tr><td>© {SHORT}</table>",
    "lists": f"<nav>{LINKS}</nav><main><h2>{TITLE}</h2><ul><li>{FIRST}<li>{SECOND}</ul><blockquote>{THIRD}</main>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(
        queries.read_corpus_table(spark, get_data_dir("sf0.001"), "pages")
    )


def pages(spark, rows):
    return add_conflicting_columns(
        create_dataframe(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<P>a<b>b</B> \n c&nbsp;&amp;lt;&#x41;&eacute<br/>d<p>e",
            ["ab c &lt;Aé", "d", "e"],
        ),
        (
            "<title>t</title><script>if (a<b) '</p>'</script><style>p{}</STYLE ><!-- <p>c --><?x?>kept",
            ["kept"],
        ),
        ("<a title='x > y' href=a'b>link</a> 1 < 2 <3 > 0", ["link 1 < 2 <3 > 0"]),
        ("</div></p>a</span>b<div>c<script>never closed", ["ab", "c"]),
        (
            "<p hidden>a<p style='display: none'>b<p title='hidden'>c<select><option>d</select><svg/>e",
            ["ce"],
        ),
        ("text<div class='cut", ["text"]),
        (f"&#{'9' * 5000};&#xD800;", ["��"]),
    ],
    ids=[
        "inline",
        "unseen",
        "angle_brackets",
        "stray_tags",
        "hidden",
        "cut_off",
        "impossible_characters",
    ],
)
def test_split_blocks_extracts_visible_text(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_block_path_excludes_closed_elements():
    blocks = split_blocks(
        "<div class='sideBar x1'><p><b>a<p><a>b</a></div><ul><li>c<li>d"
    )
    assert [sorted(block.path) for block in blocks[1::2]] == [
        [".bar", ".side", ".x", "a", "div", "p"],
        ["li", "ul"],
    ]


def test_lstm_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    arrays = [
        rng.normal(0, 0.5, shape) for shape in ((7, 3), (2, 3, 8), (2, 2, 8), (2, 1, 8))
    ]
    lstm = BidirectionalLstm(*arrays[1:])
    weights = rng.normal(size=(7, 4))
    states, backward = lstm.run(arrays[0], lengths)
    assert np.allclose(states[2:6], lstm.run(arrays[0][2:6], lengths[2:3])[0])
    for array, gradient in zip(arrays, backward(weights), strict=True):
        for index in np.ndindex(array.shape):
            array[index] += 1e-6
            numerical_gradient = (
                (lstm.run(arrays[0], lengths)[0] - states) * weights
            ).sum() / 1e-6
            array[index] -= 1e-6
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_labels_main_text_in_unseen_layouts(labeller, layout):
    blocks = split_blocks(LAYOUTS[layout])
    [labels] = labeller.label([blocks])
    assert [block.text for block, main in zip(blocks, labels, strict=True) if main] == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]


def test_accuracy_on_held_out_layouts(labeller):
    blocks, labels = zip(*generate_synthetic_pages([], 200, seed=1), strict=True)
    assert (
        np.mean(np.concatenate(labeller.label(blocks)) == np.concatenate(labels))
        >= 0.98
    )


def test_handles_edge_case_rows(spark, labeller):
    cases = [
        *(
            (html, "")
            for html in (
                None,
                "",
                " <p> </p>",
                "<script>x</script>",
                f"<nav>{LINKS}</nav>",
            )
        ),
        (
            f"<article>{f'<p>{FIRST} 😀' * 5000}</article><footer>{SHORT}",
            " ".join([f"{FIRST} 😀"] * 5000),
        ),
        (f"<article>{'<div>' * 20_000}<p>{FIRST}", FIRST),
        (FIRST, FIRST),
    ]
    result_df = extract_main_text(
        pages(spark, [(None, None, html) for html, _ in cases * 2]), labeller
    )
    assert_rows_equal(
        result_df, [(None, None, text, len(text)) for _, text in cases * 2]
    )
    assert_rows_equal(
        extract_main_text(pages(spark, [(1, "u", None)]), labeller), [(1, "u", "", 0)]
    )
    assert extract_main_text(
        pages(spark, []), train_labeller(pages(spark, []), composed=30)
    ).isEmpty()


def test_html_extraction_query_returns_exact_article_text(spark):
    def extract_article(html: str) -> str:
        return " ".join(
            unescape(
                re.sub(
                    "<[^>]*>",
                    " ",
                    re.search("<article>.*</article>", html, re.DOTALL)[0],
                )
            ).split()
        )

    data_dir = get_data_dir("sf0.1")
    page_rows = collect_tuples(queries.read_corpus_table(spark, data_dir, "pages"))
    assert_rows_equal(
        queries.html_extraction(spark, data_dir),
        [
            (*row, extract_article(html), len(extract_article(html)))
            for *row, html in page_rows
        ],
    )
