"""SentencePiece ids of whole texts, in time proportional to their length, and texts from ids.

Byte-pair merging would search a text for its best pair again and again. Instead,
every prefix of a text is given the one piece that its encoding ends with. Among the
pieces that end at a place (an automaton finds them), this is the piece that the
merge rules leave beside the last piece of what stands before it. A text's ids are
then read off the table from its end to its start.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from matchday.llm.common import column
from matchday.sources import read_table

SPACE = "▁"  # how pieces spell a space
CACHED_PARTS = 500_000
CACHED_PAIRS = 1_000_000

# Letters with the spaces before them, or other characters.
PARTS = regex.compile(rf"{SPACE}*\p{{L}}+|\P{{L}}+?(?={SPACE}*\p{{L}}|\Z)")
LETTER = regex.compile(r"\p{L}")


class PieceEncoder(dict):
    """Ids by a byte-pair model without user-defined symbols.

    As a dictionary it maps parts of texts, spaces spelt as in pieces, to their ids
    as 32-bit integers. Texts are cut where no piece can span, which is found out
    from the pieces, and a bounded number of parts is remembered.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        names = {self.library.id_to_piece(i): i for i in range(self.library.get_piece_size())
                 if not (self.library.is_control(i) or self.library.is_unknown(i)
                         or self.library.is_byte(i) or self.library.is_unused(i))}
        self.score = {piece: self.library.get_score(i) for piece, i in names.items()}
        self.ids = {piece: np.int32(i).tobytes() for piece, i in names.items()}
        joined = set(chain.from_iterable(map(pairwise, names)))
        self.by_word = not any(b == SPACE != a for a, b in joined)
        self.by_part = self.by_word and not any(
            a != SPACE and bool(LETTER.match(a)) != bool(LETTER.match(b)) for a, b in joined)
        self.by_line = self.by_word and not any("\n" in pair for pair in joined)
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in names.keys() | set(chain.from_iterable(names)):
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the merge rules: best score first, then leftmost."""
        parts, never = list(text), -float("inf")
        scores = [self.score.get(a + b, never) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.score.get(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = self.score.get(parts[at] + parts[at + 1], never)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves two pieces that stand side by side as they are."""
        if len(self.fits) > CACHED_PAIRS:
            self.fits.clear()
        found = self.fits[left, right] = self.merge(left + right) == [left, right]
        return found

    def fallback(self, char: str) -> bytes:
        """The ids of a character that is no piece: those of its bytes if the model has them."""
        ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()]
        unknown = self.library.unk_id()
        return np.array([unknown] if unknown in ids else ids, np.int32).tobytes()

    def last_pieces(self, text: str) -> list[str | None]:
        """For every prefix of a text the last piece of its encoding; none after unknown characters."""
        last: list[str | None] = [None] * (len(text) + 1)
        fits = self.fits
        for at, piece in self.automaton.iter(text):
            if last[at + 1] is None:
                before = last[at + 1 - len(piece)]
                if before is None:
                    last[at + 1] = piece
                else:
                    fit = fits.get((before, piece))
                    if fit or fit is None and self.compatible(before, piece):
                        last[at + 1] = piece
        return last

    def __missing__(self, part: str) -> bytes:
        if len(self) > CACHED_PARTS:
            self.clear()
        smaller = PARTS.findall(part) if self.by_part else [part]
        if len(smaller) > 1:
            found = b"".join(map(self.__getitem__, smaller))
        else:
            last, ids, end = self.last_pieces(part), [], len(part)
            while end:
                piece = last[end] or part[end - 1]
                ids.append(self.ids.get(piece) or self.fallback(piece))
                end -= len(piece)
            found = b"".join(reversed(ids))
        self[part] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit integers; none for a null or empty one."""
        text = self.library.normalize(text or "")
        if self.by_line:
            text = text.replace("\n", " \n ")
        if self.by_word:
            # One cut before each run of spaces: the second pass joins what the first left apart.
            split, run = f"{SPACE} {SPACE}", SPACE + SPACE
            text = text.replace(SPACE, " " + SPACE).replace(split, run).replace(split, run)
        return b"".join(map(self.__getitem__, filter(None, text.split(" "))))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept with what it has learnt for a worker's later tasks."""
    return PieceEncoder(model)


def _replace_column(df: DataFrame, old: str, new: str, dtype: T.DataType,
                    values: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with ``new``, which ``values`` computes from ``old``, as its last column."""
    kept = [c for c in df.columns if c != old and c.lower() != new.lower()]
    source = df.select(*[column(c) for c in kept], column(old)).toDF(
        *[f"c{i}" for i in range(len(kept) + 1)])  # Python stages take no names with dots
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(new, dtype)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values(batch.columns[-1])],
                                             schema=arrow)

    return source.mapInArrow(run, schema).toDF(*kept, new)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text",
                 ids_col: str = "ids") -> DataFrame:
    """Put the token ids of every text in its place, as the last column ``ids_col``.

    ``model`` is the content of a byte-pair model file. The ids are those that the
    sentencepiece library gives, without begin and end ids. Null and empty texts have
    no ids. A text of any length is read once, so time and memory grow in proportion
    to it. Every row is kept, repeated ones too; an input column named ``ids_col``
    is replaced, and an empty table gives an empty one.
    """
    def values(texts: pa.Array) -> pa.Array:
        found = [encoder(model).encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        np.frombuffer(b"".join(found), np.int32))

    return _replace_column(docs, text_col, ids_col, T.ArrayType(T.IntegerType()), values)


def decode_ids(encoded: DataFrame, model: bytes, ids_col: str = "ids",
               text_col: str = "text") -> DataFrame:
    """Put the text of every row's token ids in their place, as the last column ``text_col``.

    Null and empty ids give an empty text; ids that the model does not have are an error.
    Rows and other columns are treated as by :func:`encode_texts`.
    """
    def values(rows: pa.Array) -> pa.Array:
        decode = encoder(model).library.decode
        return pa.array([decode(ids.as_py() or []) or "" for ids in rows], pa.string())

    return _replace_column(encoded, ids_col, text_col, T.StringType(), values)


def read_model(path: str | None = None) -> bytes:
    """A model file's content, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents: number and digest of the ids, digest of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = read_model()
    encoded = encode_texts(docs, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
