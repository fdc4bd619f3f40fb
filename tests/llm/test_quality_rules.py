import re
from collections import Counter

from tagmerge.llm import quality_rules as q

ODD = [
    None, "", "   \n\t ", "one", "a b c a b c", "a a a a a", "x y z\nx y z\n \n\nx y z", "no\xa0break \x1c space",
    "é 🙂 # $ <|> " * 30, " ".join(f"w{i}" for i in range(80)), "line one here\n" * 40, "A B C D " * 20, "a b c d b c d e a b",
]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    covered = {i + j for i, r in enumerate(runs) if seen[r] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_statistics_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, n_words string")
    for row in q.add_statistics(docs).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert found == brute_force(ODD[row.doc_id]), ODD[row.doc_id]


def test_the_order_of_rules_never_changes_the_verdict(spark):
    prose = " ".join(f"word{i % 61}x{i % 7}" for i in range(200))
    rows = [(0, prose.upper()), (1, " ".join(f"plain{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))), (2, prose.replace(" ", " ### "))]
    docs = q.add_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    order = q.order_rules(docs)
    assert sorted(order) == sorted(q.RULES)
    for o in (order, order[::-1]):
        assert [r.kept for r in q.apply_rules(docs, o).orderBy("doc_id").collect()] == [False, True, False]
    assert q.order_rules(docs.limit(0)) and q.apply_rules(docs.limit(0), order).count() == 0


def test_of_rules_that_reject_alike_the_slow_one_goes_last(spark):
    docs = spark.createDataFrame([(i, f"some words {i} " * 80) for i in range(200)], "doc_id long, text string")
    slow = "length(regexp_replace(regexp_replace(text, '[aeiou]+', 'x'), '[^x]+', '')) > 0 AND sha2(text, 512) <> '' AND doc_id % 2 = 0"
    rules = {"a_slow": slow, "quick": "doc_id % 2 = 0", "never": "doc_id < 0"}
    for _ in range(3):
        assert q.order_rules(docs, rules) == ["quick", "a_slow", "never"]
