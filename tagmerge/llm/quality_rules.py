"""Rule-based quality filter that runs its rules cheapest rejection first.

Text statistics and rules are built-in SQL expressions, evaluated inside the JVM. The rules
form one CASE expression, which stops at the first rule that rejects a text. Their order comes
from a sample: the rule that rejects most texts per second of its own time goes first.
"""

from __future__ import annotations

import math
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows on which the cost and the selectivity of the rules are estimated, about.
SAMPLE_ROWS = 1000
#: How often each rule runs over the sample while it is timed.
REPEATS = 20

#: ASCII white space, as a pattern inside a SQL string.
SPACE = r"\\x20\\x09-\\x0D"
#: A text is rejected if one of these holds; each may use the text and its statistics.
RULES = {
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "3 * n_dup_lines > size(split(text, '\\n'))",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "upper_case": "2 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars",
    "exclamations": "5 * length(regexp_replace(text, '[^!?]+', '')) > n_words * 2",
    "few_letters": "2 * length(regexp_replace(text, '[0-9\\\\p{Punct}]+', '')) < length(text)",
}


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Words are separated by ASCII white space. `n_repeat_words` counts the words that lie in a
    run of three words found more than once in the text. A null text has no words. Columns of
    the input with these names, or with names that start with two underscores, are replaced.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    kept = [f"`{c}`" for c in docs.columns if c not in own and not c.startswith("__")]
    steps = [
        {
            "__words": f"filter(split(coalesce(text, ''), '[{SPACE}]+'), w -> w <> '')",
            "__lines": f"filter(split(coalesce(text, ''), '\\n'), l -> l RLIKE '[^{SPACE}]')",
            "n_symbols": "CAST(length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', '')) AS LONG)",
        },
        {
            "n_words": "CAST(size(__words) AS LONG)",
            "word_chars": "CAST(length(array_join(__words, '')) AS LONG)",
            "n_dup_lines": "CAST(size(__lines) - size(array_distinct(__lines)) AS LONG)",
            # Hashes of all three-word runs, in order.
            "__runs": "slice(transform(__words, (w, i) -> xxhash64(w, get(__words, i + 1), get(__words, i + 2))), 1, greatest(size(__words) - 2, 0))",
        },
        # Most texts repeat no run at all: only the others are sorted, equal runs side by side.
        {"__sorted": "CASE WHEN size(array_distinct(__runs)) < size(__runs) THEN array_sort(transform(__runs, (r, i) -> struct(r AS run, i AS place))) END"},
        {"__places": "array_sort(transform(filter(__sorted, (s, i) -> s.run <=> get(__sorted, i - 1).run OR s.run <=> get(__sorted, i + 1).run), s -> s.place))"},
        # A repeated run covers three words, fewer if the next one starts before its end.
        {"n_repeat_words": "CAST(coalesce(aggregate(transform(__places, (p, i) -> least(3, coalesce(get(__places, i + 1) - p, 3))), 0, (a, n) -> a + n), 0) AS LONG)"},
        {"base_failed": "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"},
    ]
    out, known = docs.select(*kept), []
    for step in steps:
        out = out.select(*kept, *known, *[F.expr(e).alias(n) for n, e in step.items()])
        known += step
    return out.select(*kept, *own)


def order_rules(docs: DataFrame, rules: Mapping[str, str] = RULES) -> list[str]:
    """The names of the rules, by the share of a sample they reject per second they take.

    `docs` needs no statistics yet: only the sample's are computed. A rule runs many times over
    the sample within one job, and what a job without a rule takes is not counted. Costs are
    compared by powers of two, so that chance differences between runs seldom change the order.
    """
    sample = add_statistics(docs.sample(min(1.0, SAMPLE_ROWS / max(1, docs.count())), seed=11)).persist()
    size, gain = max(1, sample.count()), {}
    often = sample.withColumn("__time", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(rule: str) -> tuple[float, int]:
        """The shortest of three runs, and the rows that the rule rejects."""
        times = []
        for _ in range(3):
            began = time.perf_counter()
            found = often.select(F.count_if(F.expr(rule))).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), found // REPEATS

    empty, _ = run("n_words < 0")
    for name, rule in rules.items():
        took, rejected = run(rule)
        cost = 2 ** round(math.log2(max(took - empty, 0.001)))
        gain[name] = rejected / size / cost
    sample.unpersist()
    return sorted(rules, key=lambda name: (-gain[name], name))


def apply_rules(docs: DataFrame, order: list[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add `rejected_by`, the first rule that rejects a row (null: none), and `kept`.

    The order decides how soon a rejected row is done, never whether it is rejected. A rule
    that is null for a row doesn't reject it.
    """
    verdict = F.when(F.col("base_failed"), F.lit("base"))
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    return docs.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())
