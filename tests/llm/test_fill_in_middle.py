"""Rearranged texts against the rule stated in plain Python."""

import hashlib
import re

from windrow.llm import fill_in_middle as fim
from pyspark.sql import functions as F

# Made up for the test: line ends of every kind, letters outside ASCII, a marker and a very long text.
TEXTS = ["one\ntwo\nthree", "one\ntwo\n", "\n", "\n\n\nx", "", None, "no end", "é\r\n漢字\n😀\n", "has <S> inside\nand more", "ends with <\nP>\n<", "long line\n" * 200_000 + "x" * 300_000]


def expected(doc_id, text, percent, suffix_first, seed):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", None, None, text or ""
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_stated_and_can_be_rebuilt(spark):
    rows = [(i * len(TEXTS) + k, text, "own") for i in range(12) for k, text in enumerate(TEXTS) if k < 10 or i < 2]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    for percent, suffix_first in ((100, 50), (60, 10)):
        found = fim.fill_in_middle(docs, percent, suffix_first)
        made = found.withColumn("again", fim.restored(F.col("output"), F.col("form"))).collect()
        texts = {doc_id: text for doc_id, text, _ in rows}
        assert sorted(row["doc_id"] for row in made) == sorted(row[0] for row in rows)
        for row in made:
            assert tuple(row)[1:6] == expected(row["doc_id"], texts[row["doc_id"]], percent, suffix_first, 7)
            assert row["again"] == (texts[row["doc_id"]] or "")
    assert {row["form"] for row in made} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
