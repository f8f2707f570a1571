import html
import os
import re
import time

import numpy as np
import pytest

from lotpulse.llm.html_text import BlockTagger, extract_text, leaf_blocks, main_text, train_tagger, training_pages


@pytest.fixture(scope="module")
def tagger():
    return train_tagger()


def test_blocks_of_broken_markup():
    page = """<body>one<p>two <b>three<br>four<p class=x>fi<i>ve</i> &amp; &lt;six&gt;<script>var t="</p><p>no";</script>
    <!-- <p>no</p> --><ul><li>a<li>b</ul><style>p{}</style><title>no</title> 1 < 2 &nbsp; end"""
    assert leaf_blocks(page)[0] == ["one", "two three", "four", "five & <six>", "a", "b", "1 < 2 end"]
    assert leaf_blocks("")[0] == [] and leaf_blocks("<p></p><script>x")[0] == []


@pytest.mark.parametrize("tag", ['<svg class="icon"/>', "<svg>", "<select>", "<object data='x'>", "<noscript>", "<iframe src=x>"])
def test_text_after_an_element_without_end_tag_stays(tag):
    name = re.match(r"<(\w+)", tag)[1]
    assert leaf_blocks(f"<p>one</p>{tag}<p>two</p>")[0] == ["one", "two"]
    assert leaf_blocks(f"<p>one</p>{tag}<p>two</p><{name}>no</{name}><p>three</p>")[0] == ["one", "two", "three"]


def test_silent_elements_inside_each_other():
    assert leaf_blocks("<svg><title/><svg><text>no</text></svg><text>no</text></svg><p>one</p>")[0] == ["one"]
    assert leaf_blocks('<noscript><script>"</noscript>"</script>no</noscript><script>"<!--"</script><p>one</p>')[0] == ["one"]


def test_best_labels_are_those_of_all_sequences(tagger):
    rng = np.random.default_rng(0)
    for _ in range(20):
        features = (rng.random((6, tagger.weights.shape[0])) < 0.2).astype(float)
        scores = features @ tagger.weights
        value = lambda y: sum(scores[i, k] for i, k in enumerate(y)) + sum(tagger.steps[a, b] for a, b in zip(y, y[1:]))
        every = [[n >> k & 1 for k in range(6)] for n in range(64)]
        assert value(tagger.tag(features)) == pytest.approx(max(map(value, every)))


def test_unseen_pages_are_labelled_right(tagger):
    right = total = 0
    for page in training_pages(150, seed=99):
        _, features, labels = leaf_blocks(page)
        right += sum(a == b for a, b in zip(tagger.tag(features), labels, strict=True))
        total += len(labels)
    assert right / total > 0.95
    assert isinstance(tagger, BlockTagger)


def test_articles_of_the_pages_table(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet"))
    sources = {r.page_id: r.html for r in pages.collect()}
    rows = extract_text(pages).collect()
    assert len(rows) == len(sources)
    right = 0
    for r in rows:
        article = re.search("<article>(.*)</article>", sources[r.page_id], re.S)[1]
        plain = " ".join(html.unescape(re.sub("</?(?:p|h1|br)>", " ", re.sub("</?b>", "", article))).split())
        right += r.text == plain
        assert r.n_chars == len(r.text)
    assert right / len(rows) > 0.97


def test_null_and_repeated_pages(spark, tagger):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>x</p>"), (3, "u", "<p>x</p>")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 4 and [r.text for r in found if r.page_id < 3] == ["", ""]
    assert main_text("<article><p>" + "A long text. " * 90000 + "</p></article>", tagger).count("long") == 90000


@pytest.mark.parametrize(("page", "texts"), [
    ('<p class="a"">First</p><p class="b"">Second</p>', ["First", "Second"]),
    ("<p>One <img src=x alt=Tom's> two</p><p>It's</p>", ["One two", "It's"]),
    ("<p title = 'a > b' data-x=\"c > d\">Text</p>", ["Text"]),
    ('<p class="open>Text</p>', ["Text"]),
    ("<p>Kept</p> <!-- never closed <p>gone</p>", ["Kept"]),
])
def test_quotes_count_only_where_a_value_begins(page, texts):
    assert leaf_blocks(page)[0] == texts


def test_unclosed_tags_take_no_longer_than_their_length():
    start = time.perf_counter()
    for page in ("<a" * 100_000, "<a " * 100_000, "<p>x</p>" + "<a =\"" * 100_001, "<!" * 100_000, "<a" * 100_000 + ">"):
        leaf_blocks(page)
    assert time.perf_counter() - start < 5


def test_forms_inside_articles_go_and_notices_inside_them_stay(tagger):
    text = "A long paragraph that says something useful about the matter at hand, with many words in it."
    form = "<form><p>Leave your address here and we will write to you every week, with all the news.</p><button>Send</button></form>"
    assert main_text(f"<article><p>{text}</p>{form}<p>{text}</p></article>", tagger) == f"{text} {text}"
    footer = "<footer>&copy; Some Firm. All rights reserved.</footer>"
    article = f"<article><h1>Title</h1><p>{text}</p><p>All rights reserved.</p></article>"
    assert main_text(f"<nav><a href=x>Home</a></nav>{article}{footer}", tagger) == f"Title {text} All rights reserved."
