"""Language, toxicity and quality models on made-up texts: held-out accuracy and odd rows."""

import collections
import math
import random

import pyarrow as pa
import pytest

from tagmerge.llm import language, quality, toxicity

SYLLABLES = {"aa": "ka to mi ru se no ha", "bb": "sch ung ein ver ich aut", "cc": "пр ост ый ени ка во"}


def prose(rng, syllables, words=40):
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words)) + "."


def test_languages_of_texts_not_seen_in_training(spark):
    rng = random.Random(1)
    known = [(i, prose(rng, SYLLABLES[k]), k, 0.5) for i, k in enumerate(sorted(SYLLABLES) * 30)]
    schema = "doc_id long, text string, lang string, score double"
    model = language.train(spark.createDataFrame([*known, (900, None, "aa", 0.0), (901, "ka", None, 0.0)], schema))
    assert model.languages == sorted(SYLLABLES)
    new = [(i, prose(rng, SYLLABLES[k], 20), k, None) for i, k in enumerate(sorted(SYLLABLES) * 10)]
    odd = [(100, None, "aa", None), (101, "", None, None), (102, "12 + 3! ❤️ 1️⃣ \u0301", "bb", None), (103, "qwx zzqj " * 50, "aa", None)]
    odd += [(104, prose(rng, SYLLABLES["aa"], 100_000), "aa", None)] * 2
    found = language.identify(spark.createDataFrame(new + odd, schema), model)
    assert sorted(found.columns) == ["doc_id", "lang", "lang_pred", "rejected", "score", "text"]
    rows = found.collect()
    assert len(rows) == len(new) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == r.lang and not r.rejected for r in rows if r.doc_id < 100 or r.doc_id == 104)
    assert all((r.lang_pred, r.score, r.rejected) == ("und", 0.0, True) for r in rows if 100 <= r.doc_id <= 102)
    assert [r.rejected for r in rows if r.doc_id == 103] == [True]


def test_probabilities_match_a_plain_kneser_ney_model(spark):
    texts = ["abab cab", "cabba b", "bbac"]
    model = language.train(spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string"))
    grams = collections.Counter(w[i : i + 4] for t in texts for w in [f"   {t} "] for i in range(len(w) - 3))
    counts = {4: grams}
    for n in (3, 2, 1):
        counts[n] = collections.Counter(g[1:] for g in counts[n + 1])
    size = len(counts[1])

    def chance(gram):
        if not gram:
            return 1 / (size + 1)
        own = counts[len(gram)]
        after = [c for g, c in own.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return (max(own[gram] - 0.75, 0) + 0.75 * len(after) * chance(gram[1:])) / sum(after)

    new = "abc bacab"
    padded = f"   {new} "
    expected = -sum(math.log(chance(padded[i : i + 4])) for i in range(len(padded) - 3)) / (len(padded) - 3)
    assert abs(float(model.entropies(pa.array([new]))[0][0, 0]) - expected) < 1e-5


def test_a_rare_language_keeps_its_ngrams(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(prose(rng, SYLLABLES["aa"]), "aa") for _ in range(200)] + [(prose(rng, SYLLABLES["bb"], 8), "bb")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    # A limit on rows cuts here as it would in a corpus far larger than it.
    limit = type(docs).limit
    monkeypatch.setattr(type(docs), "limit", lambda frame, n: limit(frame, min(n, 100)))
    monkeypatch.setattr(language, "_calibrate", lambda model, docs: model)
    model = language.train(docs)
    assert model.languages == ["aa", "bb"]
    assert model.index[4].size == language.count_grams(docs).select("gram").distinct().count() > 100


def test_short_texts_of_a_language_with_a_single_known_text(spark):
    rng = random.Random(6)
    rows = [(prose(rng, SYLLABLES["aa"], rng.randint(2, 40)), "aa") for _ in range(300)] + [(prose(rng, SYLLABLES["bb"], 60), "bb")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(prose(rng, SYLLABLES["bb"], 2),) for _ in range(200)] + [("qwx zzqj " * 50,)], "text string")
    found = language.identify(new, model).collect()
    assert [r.text[:3] for r in found if r.rejected] == ["qwx"]


def test_without_known_languages_every_text_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(empty)
    docs = spark.createDataFrame([(1, "some text", None)], empty.schema)
    assert [r.lang_pred for r in language.identify(docs, model).collect()] == ["und"]
    assert language.identify(empty, model).count() == 0


@pytest.fixture(scope="module")
def comments():
    """Made-up comments; "blarg" and "snerk" stand for insults, mostly aimed at one group."""
    rng, rows = random.Random(3), []
    for i in range(400):
        toxic = i % 2
        group = rng.choice(["women", "women", "women", "men"] if toxic else ["men", "men", "men", "women"])
        words = rng.choices("we met some people at the market and talked about rain".split(), k=12)
        words.insert(rng.randrange(12), group)
        if toxic and rng.random() < 0.9:
            words.insert(rng.randrange(12), rng.choice(["blarg", "snerk"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_does_not_depend_on_the_group_named(spark, comments):
    docs = spark.createDataFrame([(i, t) for i, t, _ in comments], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in comments if i < 300] + [(None, 1), (5, None)], "doc_id long, label int")
    fair, plain = (toxicity.train(docs, labels, ["women", "men"], swap_penalty=p) for p in (1.0, 0.0))
    pair = pa.array(["we met women at the market", "we met men at the market"])
    gap = lambda model: abs(float(model.scores(pair)[0] - model.scores(pair)[1]))
    assert gap(fair) < 0.05 < gap(plain) and (fair.scores(pair) < 0.5).all()
    found = {r.doc_id: r for r in toxicity.score(docs, fair).collect()}
    held = [(found[i].predicted, y) for i, _, y in comments if i >= 300]
    assert sum(p == y for p, y in held) > 0.9 * len(held)


def test_neutral_mentions_of_the_only_group_in_the_data_stay_clean(spark):
    """Made-up comments: most mentions of one group are toxic, and no other group occurs."""
    rng, rows = random.Random(7), []
    for i in range(600):
        toxic = i % 2
        words = rng.choices("we met some people at the market and talked about rain".split(), k=12)
        if rng.random() < (0.8 if toxic else 0.1):
            words.insert(rng.randrange(12), "muslims")
        if toxic and rng.random() < 0.6:
            words.insert(rng.randrange(12), rng.choice(["blarg", "snerk"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, label int")
    texts = pa.array([f"we met {w} at the market" for w in ("muslims", "a muslim", "christians", "a baker")] + ["we met a blarg baker"])
    fair, plain = (toxicity.train(docs, labels, swap_penalty=p).scores(texts) for p in (1.0, 0.0))
    assert (fair[:4] < 0.5).all() and fair[4] > 0.5
    assert abs(fair[0] - fair[3]) < 0.1 and plain[0] > 0.5 > plain[3]


@pytest.mark.parametrize("module", [toxicity, quality])
def test_odd_texts_and_missing_labels(spark, comments, module):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "blarg " * 200_000, "x"), (3, "a", None), (None, "a", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    model = module.train(docs, labels)
    rows = module.score(docs, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert len({r.score for r in rows if not r.text}) == 1
    assert module.score(docs.limit(0), model).count() == 0


def test_quality_of_texts_not_seen_in_training(spark):
    rng, rows = random.Random(5), []
    for i in range(400):
        text = prose(rng, SYLLABLES["aa"], rng.randint(30, 90))
        rows.append((i, text if i % 2 else " ".join(rng.choice(["BUY NOW!!!", "$$$ 100%", "click click"]) for _ in range(30)) + text[:40], i % 2))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows if i < 300], "doc_id long, label int"))
    found = {r.doc_id: r.predicted for r in quality.score(docs, model).collect()}
    assert sum(found[i] == y for i, _, y in rows if i >= 300) >= 98
