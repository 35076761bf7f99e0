"""Exact nearest neighbours of binary codes by Hamming distance.

Codes are cut into segments and indexed by each segment's value. A query looks
up all values at distance 0 from its own segments, then 1, 2 and so on. Once
every segment has been searched to radius r, a code not seen yet differs by more
than r in each of them, so the search ends when the k-th distance found is
covered by that bound: the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.common import column, map_batches, stored
from matchday.sources import read_table

# One task searches the codes of one block for the queries of another.
BLOCK_CODES, BLOCK_QUERIES = 65_536, 512
WIDEST_SEGMENT = 16


class SegmentIndex:
    """Codes of one length, indexed by the values of their segments."""

    def __init__(self, codes: np.ndarray):
        """``codes`` has a row of bytes per code."""
        self.codes = codes
        bits = 8 * codes.shape[1]
        # About one code per segment value, as many bits as the number of codes has.
        wide = int(np.clip(np.log2(max(len(codes), 2)), 1, WIDEST_SEGMENT))
        self.edges = np.linspace(0, bits, -(-bits // wide) + 1).astype(int)
        self.order, self.offsets, self.masks = [], [], []
        for width, values in zip(np.diff(self.edges), self.segments(codes)):
            self.order.append(np.argsort(values, kind="stable"))
            self.offsets.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << width))]))
            weight = np.bitwise_count(np.arange(1 << width))
            self.masks.append([np.flatnonzero(weight == r) for r in range(width + 1)])

    def segments(self, codes: np.ndarray) -> list[np.ndarray]:
        """The value of each segment of each code."""
        bits = np.unpackbits(codes, axis=1).astype(np.int64)
        return [bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(self.edges, self.edges[1:])]

    def search(self, query: np.ndarray, values: list[int], copies: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes that can be among the ``k`` nearest rows.

        ``copies`` tells how many rows share each code.
        """
        seen = np.zeros(len(self.codes), bool)
        within = np.zeros(8 * self.codes.shape[1] + 1, np.int64)  # rows found at each distance
        places, distances = [], []
        parts = len(self.order)
        for radius in range(max(map(len, self.masks))):
            for part in range(parts):
                if radius >= len(self.masks[part]):
                    continue
                wanted = self.masks[part][radius] ^ values[part]
                start = self.offsets[part][wanted]
                count = self.offsets[part][wanted + 1] - start
                ahead = np.cumsum(count) - count
                at = np.arange(count.sum()) + np.repeat(start - ahead, count)
                new = self.order[part][at]
                new = new[~seen[new]]
                seen[new] = True
                distance = np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)
                within += np.bincount(distance, copies[new], len(within)).astype(np.int64)
                places.append(new)
                distances.append(distance)
                # A code not seen yet is further off than this in all segments together.
                covered = parts * radius + part
                if within[:covered + 1].sum() >= k:
                    last = int(np.searchsorted(np.cumsum(within), k))
                    found, far = np.concatenate(places), np.concatenate(distances)
                    return found[far <= last], far[far <= last]
        return np.concatenate(places), np.concatenate(distances)


def search_block(codes: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows in a block of codes for each query of a block."""
    out: dict[str, list] = {"query": [], "id": [], "distance": []}
    if codes.num_rows and queries.num_rows:
        ids = codes["ids"].to_pylist()
        matrix = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        index = SegmentIndex(matrix)
        copies = np.array([len(i) for i in ids])
        wanted = queries["code"].to_pylist()
        rows = np.frombuffer(b"".join(wanted), np.uint8).reshape(len(wanted), -1)
        for code, row, values in zip(wanted, rows, np.stack(index.segments(rows), axis=1).tolist()):
            places, distances = index.search(row, values, copies, k)
            near = sorted((d, i) for p, d in zip(places.tolist(), distances.tolist()) for i in ids[p])[:k]
            out["query"] += [code] * len(near)
            out["id"] += [i for _, i in near]
            out["distance"] += [d for d, _ in near]
    return pa.table({"query": pa.array(out["query"], pa.binary()), "id": pa.array(out["id"], pa.int64()),
                     "distance": pa.array(out["distance"], pa.int32())})


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, code``: one bit per component, set where it is positive.

    Null and empty vectors have a null code; a null component counts as 0.
    """
    rows = vectors.select(column(id_col).cast("bigint").alias("id"), column(vector_col).alias("vector"))

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"id": batch["id"], "code": [
                np.packbits([(x or 0) > 0 for x in v]).tobytes() if v else None for v in batch["vector"]]}

    return map_batches(rows, run, T.StructType([T.StructField("id", T.LongType()),
                                                T.StructField("code", T.BinaryType())]))


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """``id, neighbors`` of every query: its ``k`` nearest rows, as (distance, id).

    Both tables have ``id`` (64-bit integer) and ``code`` (binary). Neighbours
    are in order of distance and id; a query's own id is not among them. Only
    codes of the same length are compared.

    Rows without a code or an id are not found, and a query without a code has
    no neighbours. Repeated queries are all returned; of rows that share id and
    code one is found. Fewer than ``k`` rows give a shorter list.
    """
    wanted = k + 1  # the query itself may be among them
    usable = codes.where("code is not null and id is not null").select("id", "code").distinct()
    # Of equal codes only the lowest ids can be in a result, however many there are.
    nth = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    distinct = stored(usable.withColumn("nth", nth).where(F.col("nth") <= wanted)
                      .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = stored(queries.where("code is not null").select("code").distinct(), "query_codes")
    code_blocks = max(1, -(-distinct.count() // BLOCK_CODES))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn("size", F.octet_length("code"))
                .withColumn(own, F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    keys = ("size", "code_block", "query_block")
    found = (dealt(distinct, "code_block", code_blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(asked, "query_block", query_blocks, "code_block", code_blocks).groupBy(*keys))
             .applyInArrow(lambda left, right: search_block(left, right, wanted),
                           "query binary, id bigint, distance int"))
    nth = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    nearest = stored(found.withColumn("nth", nth).where(F.col("nth") <= wanted).groupBy("query")
                     .agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")),
                     "neighbors")
    others = F.filter(F.coalesce("near", F.array().cast("array<struct<distance:int,id:bigint>>")),
                      lambda n: ~n["id"].eqNullSafe(F.col("id")))
    return (queries.join(nearest, F.col("code") == F.col("query"), "left")
            .select("id", F.slice(others, 1, k).alias("neighbors")))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign codes, of every twentieth one."""
    codes = stored(sign_codes(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"),
                   "sign_codes")
    return nearest_codes(codes.where("id % 20 = 0"), codes).withColumnRenamed("id", "vec_id")
