import math
import random
import re

from tagmerge.llm import licence_scan as s
from tagmerge.llm.licence_notices import NOTICES, PHRASES

COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, threshold=0.8):
    own, starts, base, notices = words(text), [], set(), set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        here = [i for i in range(len(own)) if own[i : i + len(p)] == p]
        starts += here
        base |= {label} if here else set()
    score = 1.0 if base else 0.0
    for label, notice in NOTICES:
        n, distinct = len(words(notice)), set(words(notice))
        for begin in range(0, len(own), n):
            shared = len(distinct & set(own[begin : begin + 2 * n]))
            if shared >= math.ceil(threshold * len(distinct) - 1e-9):
                notices.add(label)
                score = max(score, shared / len(distinct))
    spans = (min(starts), max(starts)) if starts else (None, None)
    return (len(own), len(starts), *spans, ",".join(sorted(base)), ",".join(sorted(base | notices)), score)


def texts():
    rng = random.Random(2)
    vocabulary = sorted({w for _, notice in NOTICES for w in words(notice)}) + ["wort", "été", "zzz"] * 20
    out = [None, "", "...", "MIT License", "mit  (LICENSE) mit-license", "GNU General\nPublic License CC BY-NC", "mit licenseé", "MIT", "License"]
    for _ in range(60):
        filler = rng.choices(vocabulary, k=rng.randint(0, 300))
        notice = [w for w in words(rng.choice(NOTICES)[1]) if rng.random() > rng.choice([0, 0.1, 0.2, 0.3])]
        out.append(" ".join(filler[:150] + notice + filler[150:]))
    return [*out, "x " * 200_000 + NOTICES[0][1] + " apache license", *out[-3:]]


def test_matches_brute_force_over_all_blocks(spark):
    rows = [(i, t, "mine") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id int, text string, labels string").repartition(3)
    out = s.scan(docs)
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in out.collect()}
    assert found == {i: brute_force(t) for i, t, _ in rows}
    assert len({f[5] for f in found.values()}) > 5
    one = out.where("text LIKE 'x x%'").first()
    assert [(n.label, n.first_word, n.share) for n in one.notices][0] == ("mit", 200_000, 1.0)
    assert s.scan(docs.limit(0)).count() == 0
    assert {r.labels for r in s.scan(docs, notices=[]).collect()} == {r.base_labels for r in out.collect()}
