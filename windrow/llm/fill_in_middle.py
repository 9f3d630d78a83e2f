"""Rearrange documents so that a model learns to fill in their middle.

A text is cut into lines, and two of the gaps between lines part it into prefix,
middle and suffix.  The suffix is then told before the middle, in one of two
orders:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Gaps and order are drawn from the document's id, so reruns agree.  Texts that
hold a marker themselves stay plain, which is why the text can always be rebuilt.

Each Arrow batch goes through ``pyarrow.compute`` as whole columns: its texts are
split into lists of lines, these are laid out flat with the number of their text,
and the lines of each part are put together again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.common import bounded_slices, let
from windrow.tables import load

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four 32-bit numbers drawn from a document's id (null: as an empty text)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]


def lines_of(texts):
    """All lines of an array of texts, each with its end of line, and beside them the number of their text and their place in it."""
    lists = pc.split_pattern(texts, "\n")
    parents = pc.list_parent_indices(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    places = np.arange(len(parents)) - (np.cumsum(sizes) - sizes)[parents]
    last = places == sizes[parents] - 1
    lines = pc.binary_join_element_wise(pc.list_flatten(lists), pa.array(np.where(last, "", "\n")), "")
    real = ~last | (pc.binary_length(lines).to_numpy() > 0)  # nothing follows the last end of line
    return pc.filter(lines, pa.array(real)), parents[real], places[real]


def arrange(texts, h1, h2, h3, h4, percent: int, suffix_first: int):
    """The columns of ``ARRANGED`` but the id, for an array of texts and the numbers drawn for them."""
    texts = pc.fill_null(texts, "")
    lines, parents, places = lines_of(texts)
    n = np.bincount(parents, minlength=len(texts))
    cuts = h1 % (n + 1), h2 % (n + 1)
    role = (places >= np.minimum(*cuts)[parents]).astype(int) + (places >= np.maximum(*cuts)[parents])

    def part(wanted: int):
        own = role == wanted
        ends = np.cumsum(np.bincount(parents[own], minlength=len(texts)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pc.filter(lines, pa.array(own))), "")

    prefix, middle, suffix = map(part, range(3))
    plain = pc.or_(pc.match_substring_regex(texts, MARKERS), pa.array((n == 0) | (h3 % 100 >= percent)))
    spm = pa.array(h4 % 100 < suffix_first)
    output = pc.if_else(plain, texts, pc.if_else(spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                                                 pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")))
    count = lambda piece: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(pc.utf8_length(piece), pa.int64()))
    return [pa.array(n, pa.int64()), pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")), count(prefix), count(middle), output]


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id, text``).

    ``n`` counts the text's lines.  ``percent`` of the documents are rearranged,
    ``suffix_first`` percent of these as ``spm``.  Null texts count as empty ones;
    these and texts with a marker have the form ``plain`` and no lengths.  Repeated
    rows give equal rows, and other columns of ``docs`` play no part.
    """
    def rearrange(batches):
        for batch in batches:
            for own in bounded_slices(batch, "text"):
                drawn = [own.column(f"h{k}").to_numpy() for k in range(1, 5)]
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), *arrange(own.column("text").cast(pa.string()), *drawn, percent, suffix_first)],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text", *draws(F.col("doc_id"), seed)).mapInArrow(rearrange, ARRANGED)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    in_order = lambda parts, *places: F.concat(*[F.get(parts, F.lit(k)) for k in places])
    cut = let(F.split(output, MARKERS), lambda parts: F.when(form == "psm", in_order(parts, 1, 3, 2)).otherwise(in_order(parts, 2, 3, 1)))
    return F.when(form == "plain", output).otherwise(cut)


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the text rebuilt from it."""
    found = fill_in_middle(load(spark, root, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
