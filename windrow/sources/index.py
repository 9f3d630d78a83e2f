"""Search-index documents and a bulk writer.

Documents are rows of string fields plus a ``doc_id``.  ``write_bulk`` writes
the bulk-API body (an action line, then the document) as newline-delimited JSON
files, one set per partition, written in parallel.  The id in every action makes
the load idempotent: sending the same result again replaces the same
documents in the index instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def document_id(*parts: Column) -> Column:
    """A stable, readable id from the identifying fields of a document, joined by '|'."""
    return F.concat_ws("|", *parts)


def bulk_lines(docs: DataFrame, index: str, doc_type: str, fields: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """The two bulk-API lines (action, source) of every document, as one text value."""
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"),
                          F.col(id_col).alias("_id")).alias("index"))
    )
    source = F.to_json(F.struct(*[F.col(f) for f in fields]))
    return docs.select(F.concat_ws("\n", action, source).alias("value"))


def write_bulk(docs: DataFrame, path: str, index: str, doc_type: str, fields: Sequence[str],
               id_col: str = "doc_id", overwrite: bool = False) -> None:
    """Write bulk-API NDJSON files for ``docs``.

    An existing target is refused unless ``overwrite`` is set.  Loading the
    same body twice leaves one document per id in the index.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    bulk_lines(docs, index, doc_type, fields, id_col).write.mode(mode).text(path)


def read_bulk(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """``doc_id`` and the string ``fields`` of every document in bulk-API files, the last one of each id.

    An action opens each document's lines.  Its first characters can't occur
    inside a document, where quotes are escaped, so files are split there.
    """
    opening = '{"index":'
    parts = spark.read.option("lineSep", opening).text(path).where("value <> ''").select(F.split("value", "\n", 3).alias("lines"))
    action = F.from_json(F.concat(F.lit(opening), F.get("lines", F.lit(0))), "index struct<_id:string>")
    source = F.from_json(F.get("lines", F.lit(1)), ", ".join(f"`{f}` string" for f in fields))
    return parts.select(action["index"]["_id"].alias("doc_id"), source.alias("source")).select("doc_id", "source.*").dropDuplicates(["doc_id"])
