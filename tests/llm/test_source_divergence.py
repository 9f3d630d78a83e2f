"""Divergences of sources against plain loops over all terms."""

import random
import re
from collections import Counter, defaultdict

from windrow.llm import source_divergence as sd


def expected(rows, least_docs, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        of = {source: shares(own) for (of_lang, source), own in counts.items() if of_lang == lang}
        whole = shares(sum((own for (of_lang, _), own in counts.items() if of_lang == lang), Counter()))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in of.items():
            pairs = [("pair", other, sum(far(p[t], q[t]) for t in kept)) for other, q in of.items() if other != source]
            terms = [("term", t, far(p[t], whole[t])) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, limit in ((pairs, None), (terms, top)):
                part.sort(key=lambda x: (-x[2], x[1].encode()))
                result += [(lang, source, *x, rank) for rank, x in enumerate(part[:limit], 1)]
    return sorted(result)


def made_up(seed, sources):
    """Invented documents in two languages, one of them without common terms, with odd letters, nulls and repeats."""
    rng = random.Random(seed)
    vocabulary = ["The", "the", "été", "É", "漢字", "a1b", "x_y", "don't", "A\tB", "[z]", "ﬁ", *(f"w{chr(97 + k)}{chr(97 + j)}" for k in range(12) for j in range(9))]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), "en", f"s{min(int(rng.expovariate(0.2)), sources)}") for _ in range(400)]
    rows += [(f"only{chr(97 + k)} here", "fr", f"f{k % 3}") for k in range(9)] + [(None, "en", "silent"), ("", None, None), ("the été", "en", None)]
    return rows + rows[:20]


def test_equals_plain_loops_with_any_blocks(spark, monkeypatch):
    rows = made_up(1, 20)
    docs = spark.createDataFrame([(*row, "own") for row in rows], "text string, lang string, source string, value string").repartition(5)
    wanted = expected(rows, 10, 10)
    assert {row[2] for row in wanted} == {"pair", "term"} and any(row[0] == "fr" and row[4] == 0 for row in wanted)
    for groups, terms, counts in ((32, 8192, 500_000), (4, 16, 50)):
        monkeypatch.setattr(sd, "GROUPS_EACH", groups)
        monkeypatch.setattr(sd, "TERMS_EACH", terms)
        monkeypatch.setattr(sd, "MOST_COUNTS", counts)
        assert sorted(map(tuple, sd.source_divergence(docs).collect())) == wanted


def test_large_counts_stay_exact(spark):
    n, total, kept = 7_000_000_000_000, 31_000_000_000_007, 12_345
    found = spark.range(1).select(sd.share(*map(sd.F.lit, (n, total, kept)))).first()[0]
    assert found == 1 + 1_000_000_000 * (n + 2) // (total + 2 * kept)


def test_no_rows(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
