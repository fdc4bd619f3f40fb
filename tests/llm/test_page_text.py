import numpy as np
import pytest

from tagmerge.llm import boosted_trees, page_text

# Made-up pages in two layouts: one names its main part, the other has only plain divisions.
SENTENCE = "The river rose again in spring, and the mill by the bridge was closed for weeks."
NAMED = """<!doctype html><html><head><title>T{0}</title><style>p{{}}</style></head><body><nav><ul><li><a href="/a">Home{0}</a>
<li><a href="/b">News</a></ul></nav><div class="ad">Buy now {0}!</div><article><h1>Story &amp; {0}</h1><p>{1} <b>Bold</b>{0}<br>end
<p>{1} {1}</p><div class="comments"><p>First! {0}</p></div></article><footer>&copy; {0} imprint</footer><script>var t="</p>";</script></body></html>"""
PLAIN = """<body><div><div><a href="/a">Home</a></div><div><a href="/b">News</a></div></div><div><h1>Story</h1><p>{0} {0}</p><p>{0} {0} {0}</p></div></body>"""


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, NAMED.format(i, " ".join([SENTENCE] * (1 + i % 4)))) for i in range(60)]
    return page_text.train(spark.createDataFrame(rows, "page_id long, html string"))


def test_keeps_the_article_and_nothing_else(model):
    found = model.extract([NAMED.format(7, SENTENCE), None, "", "<p", "just text"])
    assert found[0] == f"Story & 7\n\n{SENTENCE} Bold7 end\n\n{SENTENCE} {SENTENCE}"
    assert found[1:3] == ["", ""]


def test_finds_prose_without_telling_markup(model):
    text = model.extract([PLAIN.format(SENTENCE)])[0]
    assert SENTENCE in text and "Home" not in text


@pytest.mark.parametrize(
    ("source", "shown"),
    [
        ("<head><title>T</title><body><article><p>one</p></article>", ["one"]),
        ("<head><title>T</title><style>p{}</style><p>one", ["one"]),
        ("<head><noscript><p>off</p></noscript></head><p>one</p>", ["one"]),
        ("<p>one<svg class='x'/> two</p><svg><text>no</text></svg><p>three</p>", ["one two", "three"]),
        ("<svg><svg><text>no</text></svg><text>no</text></svg><p>one</p>", ["one"]),
        ("<svg><text>no</text><p>one</p><p>two</p>", ["one", "two"]),
        ("<button>Go<p>one</p><button><div>Stop</div></button><p>two</p>", ["one", "two"]),
        ("<select><option>A<div>one</div><select><option>B</select>two", ["one", "two"]),
        ("<p>one</p><script>var a = '<p>no</p>'", ["one"]),
        ("<p>one</p><textarea><p>no</p>", ["one"]),
    ],
)
def test_hidden_elements_without_end_tag(source, shown):
    assert [t for t in page_text.Page(source).text if t] == shown


def test_choice_never_keeps_a_node_without_its_parent():
    page = page_text.Page("<div><p>one</p><p>two</p></div><p>three</p>")
    logits = np.array([1.0 if t == "three" or g in ("html", "p") else -9.0 for t, g in zip(page.text, page.tag, strict=True)])
    assert page.choose(logits) == "three"


def test_odd_pages_and_columns(spark, model):
    rows = [(1, "u", None, "x"), (1, "u", "", "x"), (2, None, "<div>" * 3000 + "deep", "x"), (3, "u", "<article><p>" + SENTENCE * 3000, "x")]
    out = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model).collect()
    assert [r.n_chars for r in out][:2] == [0, 0] and out[3].text == SENTENCE * 3000 and "html" not in out[0]
    assert page_text.train(spark.createDataFrame([], "html string")).extract(["<p>kept</p><nav>menu</nav>"]) == ["kept"]


def test_copies_of_a_page_take_one_place_in_training(spark, monkeypatch):
    pages, sizes = ["<article>" + f"<p>{SENTENCE}" * n for n in (1, 2, 3, 4, 6)], []
    fit = boosted_trees.fit
    monkeypatch.setattr(boosted_trees, "fit", lambda x, y: sizes.append(len(y)) or fit(x, y))
    page_text.train(spark.createDataFrame([(p,) for p in pages * 20], "html string"), training_pages=5)
    assert sizes == [2 * sum(len(page_text.Page(p).tag) for p in pages)]


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).normal(size=(2000, 4))
    y = (x[:, 0] * x[:, 2] > 0).astype(float)
    model = boosted_trees.fit(x[:1500], y[:1500])
    assert ((model.logits(x[1500:]) > 0) == y[1500:]).mean() > 0.95
