"""Nearly equal vectors: spherical k-means deals them to cells, and blocks of a cell are multiplied.

Two similar vectors mostly have the same nearest centre.  Where they don't, both
lie close to the plane halfway between two centres, so vectors close to one are
also sent across it as guests.  Each pair is counted in one cell only.  Cells of
any size are compared block by block; a block task returns how many links each
vector has and one chain of links through each group, never all pairs.

The number of centres grows with the square root of the table.  Equal vectors are
compared as one.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.common import hash_fraction, stored
from windrow.llm.linking import components
from windrow.llm.vector_search import usable
from windrow.tables import load

COSINE = 0.93
#: A block task holds two blocks of about this many rows.
BLOCK_ROWS = 1024
#: Centres are fitted to about this many vectors each, drawn by hash.
SAMPLE_PER_CENTRE = 64
ROUNDS = 5
#: Rows multiplied at once.
STRIP = 512


def unit_rows(column, width: int | None = None):
    """Arrow lists of one length as rows of length 1; with ``width``, zeros are added or numbers cut off after that."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows if width is None else np.pad(rows, ((0, 0), (0, max(width - rows.shape[1], 0))))[:, :width]


def strips(batch):
    """An Arrow batch in strips of few rows, each with vectors of one length."""
    lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
    for length in np.unique(lengths):
        own = batch.filter(pa.array(lengths == length))
        for at in range(0, len(own), STRIP):
            yield own.slice(at, STRIP)


def fitted_centres(vectors: DataFrame, number: int, rows: int):
    """``number`` centres of unit length, by spherical k-means over a sample of the ``rows`` vectors (``node, embedding``).

    Each round adds up the sample's vectors per centre in the tasks that hold
    them; only the sums reach the driver.
    """
    sample = stored(vectors.select("node", "embedding").where(hash_fraction("node") * rows < number * SAMPLE_PER_CENTRE), "sample")
    first = sample.orderBy("node").limit(number).toArrow().combine_chunks().to_batches()
    parts = [part.column("embedding") for batch in first for part in strips(batch)]
    width = max([len(part[0]) for part in parts], default=1)
    centres = np.concatenate([unit_rows(part, width) for part in parts] or [np.eye(1)])
    kind = "cell int, total array<double>"
    for _ in range(ROUNDS):
        shared = vectors.sparkSession.sparkContext.broadcast(centres)

        def add_up(batches):
            sums = np.zeros(shared.value.shape)
            for batch in batches:
                for part in strips(batch):
                    own = unit_rows(part.column("embedding"), width)
                    np.add.at(sums, (own @ shared.value.T).argmax(axis=1), own)
            met = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_pydict({"cell": pa.array(met, pa.int32()), "total": pa.array(list(sums[met]), pa.list_(pa.float64()))})

        def merge(parts):
            total = np.stack(parts.column("total").to_numpy()).sum(axis=0)
            return pa.table({"cell": parts.column("cell").slice(0, 1), "total": pa.array([total], pa.list_(pa.float64()))})

        sums = sample.mapInArrow(add_up, kind).groupBy("cell").applyInArrow(merge, kind).where("exists(total, x -> x <> 0)").toArrow()
        centres = centres.copy()
        if len(sums):
            centres[sums.column("cell").to_numpy()] = unit_rows(sums.column("total").combine_chunks())
    return centres


def cells_near(rows, centres, cosine: float, dimensions: int):
    """For each unit vector, the number of its nearest centre and those of the cells that it visits.

    Of two similar vectors with different centres, one lies within half their
    distance of the plane between these.  Across many dimensions that distance
    hardly ever points straight at the plane, so less is enough there.
    """
    reach = sqrt(2 - 2 * cosine) / 2 * min(1.0, 2.4 / sqrt(dimensions)) + 1e-9
    nearness = rows @ centres.T
    home = nearness.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 1e-18))
    near = nearness.max(axis=1, keepdims=True) - nearness <= reach * between
    near[np.arange(len(rows)), home] = False
    return [np.concatenate([[own], np.flatnonzero(others)]) for own, others in zip(home, near)]


def placed_vectors(vectors: DataFrame, centres, cosine: float) -> DataFrame:
    """``vectors`` with ``cells``: the cell of each and those that it visits."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches):
        for batch in batches:
            for part in strips(batch):
                column = part.column("embedding")
                found = cells_near(unit_rows(column, shared.value.shape[1]), shared.value, cosine, len(column[0]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(pa.int32()))], [*part.schema.names, "cells"])

    return vectors.mapInArrow(place, vectors.withColumn("cells", F.array(F.lit(0))).schema)


def linked_rows(rows, cell: int, across: bool, cosine: float):
    """``rows, partners``: the places of every linked pair in a task's rows that is to be counted in this cell.

    At least one of a pair lives here.  A pair of a resident and a guest that meet
    in both their cells counts in the one with the smaller number.  If the task is
    ``across`` two blocks, only pairs of both blocks count.
    """
    cells, block, unit = rows.column("cells"), rows.column("block").to_numpy(), unit_rows(rows.column("embedding"))
    starts = cells.offsets.to_numpy()[:-1] - cells.offsets[0].as_py()
    visits, owners = cells.flatten().to_numpy(), np.repeat(np.arange(len(rows)), np.diff(cells.offsets.to_numpy()))
    homes, home = np.unique(visits[starts], return_inverse=True)
    known = np.isin(visits, homes[homes < cell])
    meets_there = np.zeros((len(rows), len(homes)), bool)  # row visits a home with a smaller number than this cell
    meets_there[owners[known], np.searchsorted(homes, visits[known])] = True
    resident = visits[starts] == cell
    places = np.arange(len(rows))
    for at in range(0, resident.sum(), STRIP):
        own = np.flatnonzero(resident)[at:at + STRIP]
        linked = unit[own] @ unit.T >= cosine
        linked &= np.where(resident, own[:, None] < places, ~meets_there[own][:, home])
        if across:
            linked &= block[own][:, None] != block
        one, other = np.nonzero(linked)
        yield own[one], other


def chained(size: int, one, other):
    """The smallest place that each of ``size`` places is linked with over any number of pairs."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[one], root[other])
        after = root.copy()
        np.minimum.at(after, one, least)
        np.minimum.at(after, other, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def block_links(placed: DataFrame, cosine: float) -> DataFrame:
    """``node, links, root``: from each task, how many vectors a node is linked with and a node of the same group."""
    cell = ["label", "length", "cell"]
    dealt = placed.select("*", F.size("embedding").alias("length"), F.explode("cells").alias("cell"))
    sizes = placed.select("label", F.size("embedding").alias("length"), F.posexplode("cells").alias("visit", "cell")).groupBy(*cell).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.min("visit").alias("nearest")).where("nearest = 0").drop("nearest")
    blocks = dealt.join(sizes, cell).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    tasks = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *cell, F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "node", "copies", "cells", "embedding")

    def compare(key, rows):
        _, _, number, left, right = (k.as_py() for k in key)
        rows = rows.combine_chunks().to_batches()[0]
        pairs = list(linked_rows(rows, number, left != right, cosine))
        one, other = map(np.concatenate, zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
        copies, nodes = rows.column("copies").to_numpy(), rows.column("node").to_numpy()
        links = np.bincount(one, copies[other], len(rows)) + np.bincount(other, copies[one], len(rows))
        met = links > 0
        return pa.table({"node": nodes[met], "links": links[met].astype(np.int64), "root": nodes[chained(len(rows), one, other)][met]})

    return tasks.groupBy(*cell, "one", "other").applyInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of one label and length are linked if their cosine, in double
    precision, is at least ``cosine``.  ``n_links`` counts the others linked
    directly, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the one with that id.  Vectors without a label, null or zero
    ones, and those with null or non-finite numbers are linked with nothing.
    Repeated rows count as vectors of their own.
    """
    takes_part = F.col("label").isNotNull() & usable(F.col("embedding"))
    node = F.when(takes_part, F.xxhash64("label", "embedding"))
    rows = vectors.select(F.col("vec_id").cast("long"), node.alias("node"), F.col("label").cast("string"), "embedding")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("embedding").alias("embedding")), "different_vectors")
    number = nodes.count()
    centres = fitted_centres(nodes, ceil(sqrt(number) / 8) or 1, number)
    placed = stored(placed_vectors(nodes.drop("vec_id"), centres, cosine), "placed_vectors")
    linked = stored(block_links(placed, cosine), "block_links")
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies", "vec_id").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    groups = known.join(smallest, "root").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(groups, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal vectors of one label, and which of each is kept."""
    return near_duplicate_vectors(load(spark, root, "embeddings"))
