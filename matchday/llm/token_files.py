"""Token ids of a corpus in compact binary files.

Ids are replaced by their rank in the corpus' frequency order, so that the most
frequent ones fit in one byte. Each rank takes one to four bytes; how many is
told by two bits in a separate block of control bytes, so that a reader finds
all lengths with one table lookup and moves whole arrays at a time.

A file holds a run of documents in ascending id order::

    magic      8 bytes, b"TOKRANK1"
    documents  uint64, number of documents
    ids        uint64, number of token ids
    lengths    documents x uint32, token ids of each document
    control    ceil(ids / 4) bytes, two bits per id (bytes of its rank, less one)
    data       ranks, little-endian, without leading zero bytes

``ranks.bin`` beside the files lists all ids by rank as uint32, and the table
``manifest`` (Parquet) names the files with their place in the corpus. Only files
in the manifest count: a task that is run again leaves its earlier file unused.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from matchday.llm.common import column, map_batches, stored
from matchday.session import new_run_path
from matchday.sources import read_table

MAGIC = b"TOKRANK1"
FILE_IDS = 4_000_000  # a file ends with the document that reaches so many ids
CACHED_CHUNKS = 600_000

# Byte-level vocabularies spell a byte as a visible character: itself where it is
# one in Latin-1, else the next free one from U+0100 on.
_VISIBLE = (*range(33, 127), *range(161, 173), *range(174, 256))
SPELLING = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}

# Characters beyond Latin, or with a lower case of two characters: such texts are
# put in lower case by the tokenizer itself.
UNCOMMON = re.compile("[^\0-\u012f\u0131-\u024f]")
# Signs that follow a word, such as a stop or comma; the tokenizer separates them anyway.
WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([^\w\s']+)")
WORD_END = re.compile(r"([.,])(?<=[^\W_][.,])(?=[ \n]|\Z)")

# Bytes of each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit ranks."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(np.int64) + (ranks > 0xFFFFFF)
    codes = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    codes[:len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    columns = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), columns[np.arange(4) < size[:, None]].tobytes()


def unpack_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ranks that :func:`pack_ranks` coded; both inputs are byte arrays."""
    size = LENGTHS[control].reshape(-1)[:count]
    start = np.cumsum(size, dtype=np.int64) - size
    ranks = data[start].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(size > byte)
        ranks[longer] |= data[start[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def id_type(tokenizer: Tokenizer) -> str:
    """The narrowest integers that hold a tokenizer's ids."""
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def write_bytes(path: str, *parts: bytes) -> None:
    """Write a file on any file system that Arrow opens (local, HDFS, S3, GCS)."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    with system.open_output_stream(name) as out:
        for part in parts:
            out.write(part)


def read_bytes(path: str) -> bytes:
    """The content of a file written by :func:`write_bytes`."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name) as source:
        return source.read()


class ChunkEncoder(dict):
    """Token ids of texts, as little-endian integers of ``dtype``.

    Where the tokenizer never looks across a blank, texts are cut at spaces and
    line ends and a chunk is encoded when it first occurs; a bounded number of
    chunks is remembered. Plain words go straight to the tokenizer's model if
    its earlier steps only put them in lower case. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.dtype = id_type(self.tokenizer)
        self.code = "H" if self.dtype == "<u2" else "I"
        self.by_chunk = self.whole("Ab, cd.\n ef") == b"".join(map(self.whole, ("ab", ",", "cd", ".", "ef")))
        letters = "abcdefghijklmnopqrstuvwxyzàéîõüñşž"
        self.by_word = self.by_chunk and self.plain(letters) == self.whole(letters.upper())

    def whole(self, text: str) -> bytes:
        """The ids of a text by all steps of the tokenizer."""
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pack(self, ids: Iterable[int]) -> bytes:
        """Ids as bytes."""
        ids = list(ids)
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def plain(self, word: str) -> bytes:
        """The ids of a word by the tokenizer's model alone."""
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(SPELLING)
        return self.pack(token.id for token in self.model.tokenize(spelt))

    def __missing__(self, chunk: str) -> bytes:
        common = self.by_word and (chunk.isascii() or not UNCOMMON.search(chunk))
        signed = WORD_AND_SIGNS.fullmatch(chunk) if common else None
        if signed:
            ids = self[signed[1]] + self[signed[2]]
        elif common and chunk.isalpha() and chunk.islower():
            ids = self.plain(chunk)
        else:
            ids = self.whole(chunk)
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null."""
        text = text or ""
        if not self.by_chunk:
            return self.whole(text)
        if len(self) > CACHED_CHUNKS:
            self.clear()
        if self.by_word and (text.isascii() or not UNCOMMON.search(text)):
            text = WORD_END.sub(r" \1", text.lower())  # fewer different chunks, the same ids
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> ChunkEncoder:
    """The encoder of a tokenizer, kept with its chunks for a worker's later tasks."""
    return ChunkEncoder(tokenizer)


def encode_texts(docs: DataFrame, id_col: str, text_col: str, tokenizer: str,
                 end_id: int, order_col: str) -> DataFrame:
    """``part, pos, id, ids`` in ascending order of ``order_col``.

    ``part`` numbers the ranges of that column and ``pos`` the rows in each.
    """
    rows = docs.select(column(order_col).alias("place"), column(id_col).alias("id"),
                       column(text_col).alias("text"))
    ordered = (rows.repartitionByRange("place").sortWithinPartitions("place", "text")
               .select("id", "text"))

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        chunks = encoder(tokenizer)
        end = np.array([end_id], chunks.dtype).tobytes()
        part, pos = TaskContext.get().partitionId(), 0
        for batch in batches:
            size = len(batch["id"])
            yield {"part": [part] * size, "pos": list(range(pos, pos + size)), "id": batch["id"],
                   "ids": [chunks.encode(text) + end for text in batch["text"]]}
            pos += size

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("pos", T.LongType()),
        T.StructField("id", rows.schema["id"].dataType), T.StructField("ids", T.BinaryType())])
    return stored(map_batches(ordered, run, schema), "token_ids", "snappy")


def ids_by_frequency(encoded: DataFrame, dtype: str) -> np.ndarray:
    """All ids in use, the most frequent first and the lower first among equals.

    Counts are summed up per batch and then by Spark; what reaches the driver is
    at most one row per entry of the tokenizer's vocabulary.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype), minlength=len(total))
            seen[:len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield {"token": used.tolist(), "n": total[used].tolist()}

    counts = (map_batches(encoded.select("ids"), run, "token bigint, n bigint")
              .groupBy("token").agg(F.sum("n").alias("n")).collect())
    return np.array([r["token"] for r in sorted(counts, key=lambda r: (-r["n"], r["token"]))], "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2, order_col: str | None = None) -> None:
    """Encode every text and write the ids under ``path``, in ascending order.

    The order is that of ``order_col``, by default the id. ``tokenizer`` is the
    content of a tokenizer file; ``path`` is a new folder that all executors
    reach. Each document's ids end with ``end_id``.

    A null text has no ids but the end id. Rows without a place in the order come
    first and those with the same one are ordered by text; repeated rows are all
    written. An empty table gives an empty manifest. Other columns are ignored.
    """
    dtype = id_type(Tokenizer.from_str(tokenizer))
    encoded = encode_texts(docs, id_col, text_col, tokenizer, end_id, order_col or id_col)
    order = ids_by_frequency(encoded, dtype)
    write_bytes(f"{path}/ranks.bin", order.tobytes())
    rank = np.zeros(int(order.max()) + 1 if len(order) else 0, np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)

    def save(rows: list[tuple]) -> dict:
        ids = np.frombuffer(b"".join(r[3] for r in rows), dtype)
        name = f"{path}/{rows[0][0]:06d}-{rows[0][1]:012d}-{uuid.uuid4().hex}.tokens"
        counts = np.array([len(rows), len(ids)], "<u8")
        lengths = np.array([len(r[3]) // ids.itemsize for r in rows], "<u4")
        write_bytes(name, MAGIC, counts.tobytes(), lengths.tobytes(), *pack_ranks(rank[ids]))
        return {"file": [name], "part": [rows[0][0]], "pos": [rows[0][1]],
                "n_tokens": [len(ids)], "ids": [[r[2] for r in rows]]}

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(batch["part"], batch["pos"], batch["id"], batch["ids"]):
                # A file holds rows that follow each other, whatever a task is dealt.
                if rows and (held >= FILE_IDS or row[:2] != (rows[-1][0], rows[-1][1] + 1)):
                    yield save(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3]) // np.dtype(dtype).itemsize
        if rows:
            yield save(rows)

    schema = T.StructType([
        T.StructField("file", T.StringType()), T.StructField("part", T.IntegerType()),
        T.StructField("pos", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(encoded.schema["id"].dataType))])
    map_batches(encoded.select("part", "pos", "id", "ids"), run, schema).write.parquet(
        f"{path}/manifest")


def decode_file(content: bytes, by_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of a file's documents and all their token ids."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    n_docs, n_ids = (int(n) for n in np.frombuffer(content, "<u8", 2, 8))
    lengths = np.frombuffer(content, "<u4", n_docs, 24)
    at = 24 + 4 * n_docs
    control = np.frombuffer(content, np.uint8, (n_ids + 3) // 4, at)
    data = np.frombuffer(content, np.uint8, -1, at + len(control))
    return lengths, by_rank[unpack_ranks(control, data, n_ids)]


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id, start, n_tokens, ids`` of every document in token files, ``ids`` as 32-bit integers.

    ``start`` is the number of ids in all documents before it.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    # Offsets within a range of ids first, then one row per range for the whole order.
    parts = manifest.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    files = (manifest.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
             .join(before, "part")
             .select("file", (F.col("base") + F.col("within")).alias("start"), "ids"))
    by_rank = np.frombuffer(read_bytes(f"{path}/ranks.bin"), "<u4")
    schema = T.StructType([
        T.StructField(id_col, manifest.schema["ids"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for file, start, doc_ids in zip(batch["file"], batch["start"], batch["ids"]):
                lengths, ids = decode_file(read_bytes(file), by_rank)
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                yield {id_col: doc_ids, "start": (start + starts).tolist(),
                       "n_tokens": lengths.tolist(),
                       "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]}

    # The rows are small but the files are not: one task for each shuffle partition.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(files.repartition(tasks, "file"), run, schema)


def export_token_ids(docs: DataFrame, tokenizer_path: str | None = None,
                     order_col: str | None = None) -> DataFrame:
    """Write a table's token files to a new shared folder and describe what they hold.

    Per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32
    of its ids as little-endian 32-bit integers. The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    source = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(source, encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_path(docs.sparkSession, "llm/token_files")
    write_token_files(docs, path, tokenizer, order_col=order_col)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back: place, size and checksum per document."""
    return export_token_ids(read_table(spark, data_dir, "documents"))
