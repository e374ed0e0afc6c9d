"""Article text that must stay, and template text that must go."""

import random

import pytest

from staywatch.llm import html_wrappers

SHAPE = "page_id long, url string, html string"


def texts(spark, pages, host="http://a.b/"):
    rows = [(i, f"{host}{i}", page) for i, page in enumerate(pages)]
    return {row["page_id"]: row["text"] for row in html_wrappers.extract_articles(spark.createDataFrame(rows, SHAPE)).collect()}


CASES = {
    "<p>One</p><svg/><p>Two</p><svg><title>x</title></svg><p>Three</p>": "One\nTwo\nThree",
    "<article><template-x>One</template-x><p>Two</p></article><template>no</template>": "One\nTwo",
    '<article><h2 id="share-prices-fall">Share prices</h2><p>fall</p></article>': "Share prices\nfall",
    '<article><div class="entry-header"><h1>Title</h1></div><div class="share-price">9</div><p id="menu">Soup</p></article>': "Title\n9\nSoup",
    '<article><p>Text</p><div class="comments">Nice</div><div class="post-comments">So</div><div class="ad">Buy</div></article>': "Text",
    '<div class="site-menu">Home</div><p>Text</p><div id="footer-links">Legal</div>': "Text",
    "<script/>var x</script><p>a &lt;b&gt;\n &amp;amp; c<p>d<br>e": "a <b> &amp; c\nd\ne",
}


def test_no_article_text_is_lost(spark):
    assert texts(spark, CASES) == dict(enumerate(CASES.values()))


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    rng = random.Random(1)
    own = [" ".join(rng.choice("abcdefgh") * 5 for _ in range(12)) for _ in range(30)]
    page = "<article><p>We use cookies on this site</p><h1>{0}</h1><p>The end is near</p></article><div>Call us</div>"
    plain = "<div>Read our offers</div><div><p>{0}</p></div>"
    assert texts(spark, [page.format(text) for text in own]) == dict(enumerate(own))
    assert texts(spark, [plain.format(text) for text in own]) == dict(enumerate(own))


def test_copies_of_one_article_keep_their_text(spark):
    pages = [f"<article><h1>Same title</h1><p>Same long text</p><p>{i}</p></article>" for i in range(30)]
    assert texts(spark, pages) == {i: f"Same title\nSame long text\n{i}" for i in range(30)}


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, None, "<p>x"), (1, None, "<p>x"), (None, "http://h/", ""), (2, "", None)], SHAPE + "")
    found = html_wrappers.extract_articles(rows.selectExpr("*", "html as text", "url as host", "1 as slots")).collect()
    assert sorted(row["text"] for row in found) == ["", "", "x", "x"]
    assert html_wrappers.extract_articles(rows.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 3, 60, 400])
def test_groups_of_any_length_fold(length):
    part = [f"t{i}" for i in range(length)]
    assert html_wrappers.fold(["a", *part * 4, "b"]) == ["a", ["+", *part], "b"]
