"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

1. Equal texts are brought down to one row each.
2. Every distinct text gets a BagMinHash signature, whose places are cut into
   bands; texts that agree in a whole band are candidates.
3. Candidates that hang together form a group. Groups are cut into blocks of
   bounded size, and each pair of blocks is compared in one task: signatures
   first, then the multisets of shingles themselves. Texts that are already
   connected there are not compared again, and only connecting links come out.
4. Connected links make the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import ROW, field, map_batches, packed, stored, text_key, unpacked
from matchday.llm.components import components
from matchday.llm.signatures import overlap, shingles, signatures
from matchday.sources import read_table

# Texts at the least similarity of 0.8 share a band with a probability of 0.9999.
BANDS, BAND_PLACES = 30, 6
# Signatures that agree this much less than the wanted similarity (4.5 standard
# deviations) are taken as different without looking at the shingles.
SLACK = 0.14
# A block of texts to compare holds about this many texts or characters.
BLOCK_TEXTS, BLOCK_CHARS = 500, 8_000_000
SIGNED_AT_ONCE = 256


def distinct_texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per text: a number ``node``, its key and size, its lowest id and that row."""
    text = F.coalesce(field(text_col), F.lit(""))
    rank = F.struct(field(id_col).isNull(), field(id_col))
    return stored(rows.groupBy(text_key(text).alias("text_key"))
                  .agg(F.min_by(ROW, rank).alias(ROW), F.min(field(id_col)).alias("first_id"))
                  .withColumn("node", F.monotonically_increasing_id())
                  .withColumn("chars", F.coalesce(F.char_length(field(text_col)), F.lit(0))),
                  "distinct_texts")


def sign(texts: DataFrame) -> DataFrame:
    """``node, signature, bands`` of each text that has words.

    The signature keeps eight bits per place, enough to estimate a similarity;
    ``bands`` holds one hash for each band.
    """
    places = BANDS * BAND_PLACES

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, len(batch["node"]), SIGNED_AT_ONCE):
                bags = [shingles(t) for t in batch["text"][at:at + SIGNED_AT_ONCE]]
                some = [i for i, bag in enumerate(bags) if len(bag[0])]
                if not some:
                    continue
                rows = signatures([bags[i] for i in some], places)
                short = (rows & np.uint64(0xFF)).astype(np.uint8)
                yield {"node": [batch["node"][at + i] for i in some],
                       "signature": [row.tobytes() for row in short],
                       "places": rows.view(np.int64).tolist()}

    signed = map_batches(texts, run, "node bigint, signature binary, places array<bigint>")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.slice("places", i * BAND_PLACES + 1, BAND_PLACES)))
    return stored(signed.select("node", "signature", bands.alias("bands")), "signatures")


def compare_block(table: pa.Table, similarity: float) -> pa.Table:
    """Links that connect the similar texts of one pair of blocks.

    ``side`` tells the blocks apart; within a single block all sides are equal.
    """
    node = table["node"].to_pylist()
    side = table["side"].to_numpy()
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8)
    signature = signature.reshape(len(node), -1)
    bags = [shingles(text) for text in table["text"].to_pylist()]
    size = np.array([counts.sum() for _, counts in bags])
    group = np.arange(len(node))
    one_block = (side == side[0]).all()
    a, b = [], []
    for i in range(len(node) - 1):
        near = (signature[i + 1:] == signature[i]).mean(axis=1) >= similarity - SLACK
        near &= np.minimum(size[i + 1:], size[i]) >= similarity * np.maximum(size[i + 1:], size[i])
        near &= group[i + 1:] != group[i]
        if not one_block:
            near &= side[i + 1:] != side[i]
        for j in np.flatnonzero(near) + i + 1:
            if group[j] != group[i] and overlap(bags[i], bags[j]) >= similarity:
                group[group == group[j]] = group[i]
                a.append(node[i])
                b.append(node[j])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def similar_links(texts: DataFrame, text_col: str, similarity: float) -> DataFrame:
    """Links ``a, b`` between texts whose components are those of all similar pairs."""
    signed = sign(texts.select("node", field(text_col).alias("text")))
    places = signed.select("node", F.explode("bands").alias("band"))
    shared = stored(places.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("band", "first"), "shared_bands")
    # Of all that a text is linked to by its bands, the lowest stands for the rest;
    # texts of one group mostly name the same ones, so few links remain.
    linked = (places.join(shared, "band").groupBy("node")
              .agg(F.array_union(F.collect_set("first"), F.array(F.col("node"))).alias("linked")))
    groups = components(linked.select(F.array_min("linked").alias("a"), F.explode("linked").alias("b"))
                        .where("a < b"))
    sized = stored(groups.join(texts.select("node", "chars"), "node")
                   .groupBy("label").agg(F.ceil(F.greatest(
                       F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int")
                       .alias("blocks")), "group_sizes")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = stored(groups.join(sized, "label")
                   .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                   .select("label", "node", "side", other)
                   .select("label", "node", "side", F.least("side", "other").alias("low"),
                           F.greatest("side", "other").alias("high")), "blocks")
    members = (dealt.join(signed.select("node", "signature"), "node")
               .join(texts.select("node", field(text_col).alias("text")), "node"))
    return (members.groupBy("label", "low", "high")
            .applyInArrow(lambda table: compare_block(table, similarity), "a bigint, b bigint"))


def classify(docs: DataFrame, id_col: str, text_col: str,
             similarity: float) -> tuple[DataFrame, DataFrame]:
    """The distinct texts, and for those with near duplicates their class.

    A class has the lowest id in it as ``class_id`` and the text with that id as
    ``keeper``.
    """
    texts = distinct_texts(packed(docs), id_col, text_col)
    labels = components(similar_links(texts, text_col, similarity))
    rank = F.struct(F.col("first_id").isNull(), F.col("first_id"), F.col("node"))
    named = stored(labels.join(texts.select("node", "first_id"), "node").groupBy("label")
                   .agg(F.min("first_id").alias("class_id"), F.min_by("node", rank).alias("keeper")),
                   "classes")
    return texts, stored(labels.join(named, "label").select("node", "class_id", "keeper"), "members")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = 0.8) -> DataFrame:
    """``id, class_id`` for every row: the lowest id among its near duplicates.

    Texts are linked when the weighted Jaccard similarity of their runs of five
    words (case and punctuation aside) is at least ``similarity``; linked texts,
    also through others, form a class. A text of under five words is one run.

    Equal texts always share a class, null and empty ones too, and texts without
    words have no other duplicates. Repeated rows are all returned. Rows without
    an id belong to the class of their text, which has no id if no row of it
    has. An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias(text_col))
    texts, members = classify(rows, id_col, text_col, similarity)
    named = stored(texts.select("text_key", "node", "first_id").join(members, "node", "left")
                   .select("text_key", F.coalesce("class_id", "first_id").alias("class_id")),
                   "text_classes")
    keyed = packed(rows).select(field(id_col).alias(id_col),
                                text_key(F.coalesce(field(text_col), F.lit(""))).alias("text_key"))
    return keyed.join(named, "text_key").select(id_col, named["class_id"])


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = 0.8) -> DataFrame:
    """One row of each class of near duplicates, the one with the lowest id.

    Keeps the input columns. See :func:`near_duplicate_classes` for the classes;
    of equal rows one stays.
    """
    texts, members = classify(docs, id_col, text_col, similarity)
    kept = texts.join(members, "node", "left").where("keeper is null or keeper = node")
    return unpacked(kept, docs.columns)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lowest document id among its near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
