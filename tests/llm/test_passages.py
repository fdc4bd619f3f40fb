import random
import re

from tagmerge.llm import passages


def brute_force(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_matches_brute_force_on_shared_passages_and_odd_rows(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice("ab cd ef gh ij kl mn op qr st é 日本".split()) + str(rng.randrange(9)) for _ in range(n))
    shared = [prose(n) for n in (12, 13, 30, 90)]
    rows = []
    for i in range(60):
        parts = [prose(rng.randrange(25))]
        for _ in range(rng.randrange(4)):
            piece = rng.choice(shared).split(" ")
            low = rng.randrange(len(piece))
            parts += [" ".join(piece[low:]), prose(rng.randrange(9))]
        rows.append((rng.randrange(1000), " \n".join(parts)))
    rows += [(2000, shared[3]), (2001, shared[3]), (2002, "loop " * 40), (2003, "loop " * 15), (2003, "loop " * 15), (7, None), (8, ""), (9, " \t "), (None, shared[3])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(5)
    found = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in passages.remove_repeats(docs, window=12).collect()]
    assert sorted(found, key=str) == brute_force(rows, 12)


def test_own_spacing_keeps_clean_texts_as_they_are(spark):
    text = "First line.\n\nSecond  line\tends.\n"
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, passage), (3, "a\n" + passage + "\nb  c ")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in passages.remove_repeats(docs, own_spacing=True).collect()}
    assert out == {1: text, 2: passage, 3: "a\nb  c "}
    assert passages.remove_repeats(docs.limit(0)).count() == 0
