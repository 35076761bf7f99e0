"""Removal of lines that many documents repeat.

Lines are normalised, hashed and counted by distinct document; a line found in
too many documents stays only in the one with the highest id. Only long lines
travel, as hashes with their position; the documents' own text moves once, when
the positions to drop are joined back and the rest is put together in order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import ROW, column, field, packed, stored, text_key, unpacked
from matchday.sources import read_table

BLANKS = " \t\n\x0b\x0c\r"

# What `deduplicate_documents` returns, for tables `documents`.
REPEATED_LINES_SQL = r"""
with lines as (
    select doc_id, rid, pos, line,
           translate(trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from (select doc_id, rid, unnest(parts) as line, generate_subscripts(parts, 1) as pos
          from (select doc_id, row_number() over () as rid,
                       string_split(coalesce(text, ''), chr(10)) as parts
                from documents))),
repeated as (
    select key, max(doc_id) as keeper from lines
    where length(key) >= 40 group by key having count(distinct doc_id) >= 5)
select doc_id, n_lines, n_dropped, sha256(kept) as kept_sha256
from (select any_value(l.doc_id) as doc_id, count(*) as n_lines,
             count(*) filter (r.key is not null and l.doc_id is distinct from r.keeper) as n_dropped,
             coalesce(string_agg(l.line, chr(10) order by l.pos)
                 filter (r.key is null or l.doc_id is not distinct from r.keeper), '') as kept
      from lines l left join repeated r on l.key = r.key
      group by l.rid)
"""


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase,
                       string.ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Take lines repeated across documents out of every document but one.

    A line counts when its key (see :func:`line_key`) has at least
    ``min_chars`` code points and at least ``min_docs`` different ids hold it;
    the document with the highest id keeps all its copies. Returns the input
    columns with the remaining text in ``text_col``, and ``n_lines`` (before)
    and ``n_dropped``.

    A null text is one empty line and comes back as an empty text. Rows without
    an id do not count as documents and keep none of the repeated lines.
    Repeated rows count once and are each returned. An empty table gives an
    empty result; ``n_lines`` and ``n_dropped`` replace input columns so named.
    """
    text = F.coalesce(field(text_col), F.lit(""))
    rows = packed(docs).select(ROW, field(id_col).alias("id"), text_key(text).alias("text_key"))
    keys = F.transform(F.split(text, "\n", -1), line_key)
    lines = (rows.select("id", "text_key", F.posexplode(keys).alias("pos", "key"))
             .where(F.char_length("key") >= min_chars)
             .select("id", "text_key", "pos", text_key(F.col("key")).alias("key")))
    repeated = stored(lines.groupBy("key")
                      .agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"))
                      .where(F.col("n_docs") >= min_docs).select("key", "keeper"),
                      "repeated_lines")
    dropped = (lines.join(repeated, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("drop_id"), F.col("text_key").alias("drop_key"))
               .agg(F.collect_set("pos").alias("dropped")))
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("drop_id"))
                       & (F.col("text_key") == F.col("drop_key")), "left")
    joined = joined.select(ROW, "dropped", F.split(text, "\n", -1).alias("lines"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.coalesce(field(text_col), F.lit(""))).otherwise(
        F.array_join(F.transform(places, lambda p: F.col("lines")[p]), "\n"))
    return unpacked(joined, docs.columns, {
        text_col: kept,
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint")})


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(column("text"), 256).alias("kept_sha256"))
