"""Test that the highest-scoring region of a page is its article. All pages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_random_words
from tests.support import make_df, collect_tuples
from wardlight.llm.main_text import (
    ANYWHERE,
    LINK_WORD,
    WORD,
    find_best_region,
    default_weights,
    extract_main_text,
    train_weights,
    extract_page_text,
)


def words(seed, n_words):
    return " ".join(make_random_words(seed, n_words))


def anonymous_page(seed):
    """Return the HTML of a page with no semantic markup, and its expected article text."""
    blocks = [words((seed, n), size) for n, size in enumerate((6, 70, 50, 3))]
    links = "".join(
        f"<li><a href='/{n}'>{words((seed, 'link', n), 2)}</a></li>" for n in range(6)
    )
    article = "<h2>{}</h2><p>{}</p><p><em>{}</em></p><p>{}</p>".format(*blocks)
    html = (
        f"<div><div>{words('motto', 4)}</div><ul>{links}</ul></div><div><div>{article}</div></div>"
        f"<div><ul>{links}</ul><div>{words('legal', 8)}</div></div>"
    )
    return html, "\n\n".join(blocks)


def test_best_region_is_maximum_sum_subarray():
    rng = random.Random(4)
    for size in list(range(12)) * 30:
        scores = [rng.randint(-5, 4) for _ in range(size)]
        max_sum = max(sum(scores[i:j]) for j in range(size + 1) for i in range(j + 1))
        assert sum(scores[slice(*find_best_region(scores))]) == max_sum


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("bare  text,\n1 < 2", "bare text, 1 < 2"),
        ("<p>a&amp;b &lt;p&gt; &#x1F642;&nbsp;&eacute;", "a&b <p> 🙂 é"),
        ("<p>first<p>un<b>bro</b>ken", "first\n\nunbroken"),
        ("<P title='a>b'>one<br>two<BR> <br/>three", "one two\n\nthree"),
        (
            "<p>kept<script>x='</p><p>no'</script><!-- <p>no --> too<style>p{",
            "kept too",
        ),
        (
            "<p>one two<p class=ad>buy<p hidden>secret<p>three four",
            "one two\n\nthree four",
        ),
        (
            "<form><h1>Head line</h1><p>all in a form</p></form>",
            "Head line\n\nall in a form",
        ),
        ("<pre>x <span class='comment'># why</span></pre>", "x # why"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<div>" * 30_000 + "deep" + "</i>" * 30_000 + "<a b='" * 30_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_small_and_malformed_pages(html, expected):
    assert extract_page_text(html, default_weights()) == expected


def test_removes_boilerplate_and_keeps_full_article():
    html = f"""<html><head><title>Title</title></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice">{words(1, 40)}</div>
        <main><article><header><h1>Headline</h1></header><p>First <a href="/">link</a>.</p>
        <div class="ad-slot">{words(2, 30)}</div><h2 id="related-work">Related work</h2>
        <form><label>Subscribe</label></form><ul><li>a<li>b</ul>
        <section class="comments"><p>{words(3, 200)}</p></section></article>
        <div><p>{words(4, 300)}</p></div></main><aside>{words(5, 90)}</aside></body>"""
    assert (
        extract_page_text(html, default_weights())
        == "Headline\n\nFirst link.\n\nRelated work\n\na\n\nb"
    )


def test_trained_weights_generalize_to_unseen_pages(spark):
    train_df = make_df(
        spark, "html string, truth string", list(map(anonymous_page, range(30)))
    )
    weights = train_weights(train_df, label="truth")
    assert weights[ANYWHERE, "li"] < default_weights()[ANYWHERE, "li"]
    assert all(
        (w > 0) == (kind in (WORD, LINK_WORD)) for (_, kind), w in weights.items()
    )
    unseen_pages = [*map(anonymous_page, range(100, 120)), (None, "")]
    pages_df = make_df(spark, "html string, truth string", unseen_pages).withColumn(
        "text", F.lit(1)
    )
    actual = collect_tuples(extract_main_text(pages_df, weights), "text", "truth")
    assert len(actual) == 21 and all(text == expected for text, expected in actual)


def test_article_tag_labels_training_data_but_does_not_determine_region(spark):
    def make_tagged_page(seed):
        html = anonymous_page(seed)[0]
        return (
            html.replace("<div><h2>", "<article><h2>").replace(
                "</p></div>", "</p></article>"
            ),
        )

    weights = train_weights(
        make_df(spark, "html string", list(map(make_tagged_page, range(30))))
    )
    story = words(1, 600)
    continuation = words(2, 500)
    teaser = words(3, 8)
    split_article_html = (
        f"<article><p>{story}</p></article><article><p>{continuation}</p></article>"
    )
    assert (
        extract_page_text(split_article_html, weights) == f"{story}\n\n{continuation}"
    )
    links = "<li><a href='/'>more</a></li>" * 6
    teaser_html = (
        f"<div><p>{story}</p></div><ul>{links}</ul><article><p>{teaser}</p></article>"
    )
    assert extract_page_text(teaser_html, weights) == story
