"""Language of texts and of the spans of mixed-language texts.

Each word is scored for every language by its letter sequences; its script
rules out languages that are not written in it. A Viterbi path through a text's
word scores, with a penalty for each switch, then labels spans of one language,
so that a short foreign word does not break a span but a foreign sentence does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.common import column, map_batches, text_key
from matchday.sources import read_table

UNKNOWN = "und"

# First and last code point of the letters of each script, by Unicode block.
SCRIPTS = (
    ("latin", 0x0041, 0x02AF), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F),
    ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x07BF),
    ("indic", 0x0900, 0x0DFF), ("thai", 0x0E00, 0x0E7F), ("lao", 0x0E80, 0x0EFF),
    ("tibetan", 0x0F00, 0x0FFF), ("burmese", 0x1000, 0x109F), ("georgian", 0x10A0, 0x10FF),
    ("hangul", 0x1100, 0x11FF), ("ethiopic", 0x1200, 0x139F), ("khmer", 0x1780, 0x17FF),
    ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x3FFFF),
)
SCRIPT_NAMES = tuple(dict.fromkeys(name for name, _, _ in SCRIPTS)) + ("other",)
SCRIPT_STARTS = np.array([first for _, first, _ in SCRIPTS])
SCRIPT_ENDS = np.array([last for _, _, last in SCRIPTS])
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(name) for name, _, _ in SCRIPTS])

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16  # letter sequences are hashed into so many counters per language
LONGEST = 4  # letters in a sequence, a word's edges included
RULED_OUT = -1e4
CHARS_AT_ONCE = 2_000_000

SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("lang", T.StringType())]))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log-probabilities of letter sequences, and the scripts of each language."""

    languages: tuple[str, ...]
    log_p: np.ndarray  # languages x BUCKETS
    scripts: np.ndarray  # languages x scripts, whether the language uses the script


def word_scripts(words: list[str]) -> np.ndarray:
    """The script of each word's first letter, as an index of ``SCRIPT_NAMES``."""
    first = np.array([ord(w[0]) for w in words], np.int64)
    at = np.searchsorted(SCRIPT_STARTS, first, "right") - 1
    known = (at >= 0) & (first <= SCRIPT_ENDS[at])
    return np.where(known, SCRIPT_IDS[at], len(SCRIPT_NAMES) - 1)


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word index and bucket of every run of one to four letters, word edges included."""
    letters = np.frombuffer(("\0" + "\0".join(words) + "\0").lower().encode("utf-32-le",
                                                                         "surrogatepass"), "<u4")
    edge = letters == 0
    word = np.cumsum(edge) - 1
    owners, buckets = [], []
    code = np.zeros(len(letters), np.uint64)
    inside = np.ones(len(letters), bool)  # no edge strictly within the run
    for size in range(1, LONGEST + 1):
        n = len(letters) - size + 1
        if n <= 0:
            break
        if size > 2:
            inside = inside[:n] & ~edge[size - 2:size - 2 + n]
        code = code[:n] * np.uint64(0x9E3779B97F4A7C15) + letters[size - 1:] + np.uint64(size)
        at = np.flatnonzero(inside[:n] & (~edge[:n] if size == 1 else word[:n] < len(words)))
        mixed = code[at] * np.uint64(0xD6E8FEB86659FD93)
        owners.append(word[at])
        buckets.append((mixed >> np.uint64(48)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def sample_texts(labelled: DataFrame, lang_col: str, text_col: str, per_language: int) -> DataFrame:
    """Different texts of each language, about ``per_language`` of them, picked by hash."""
    rows = (labelled.select(column(lang_col).alias("lang"), column(text_col).alias("text"))
            .where("lang is not null and text is not null"))
    # Copies are drawn together, so the share is one of different texts.
    counts = (rows.select("lang", text_key(F.col("text")).alias("key")).distinct()
              .groupBy("lang").count().collect())  # one row per language
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], per_language / row["count"]).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(5), "text"), 11) * F.lit(2.0 ** -53)
    return (rows.where(draw < share).groupBy("lang", text_key(F.col("text")).alias("key"))
            .agg(F.any_value("text").alias("text")).select("lang", "text"))


def train_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    per_language: int = 2000) -> LanguageModel:
    """Learn letter sequences and scripts from labelled texts.

    Only a sample of about ``per_language`` different texts of each language is
    used. Rows without text or language are left out. What reaches the driver is
    at most ``BUCKETS`` counters and a few scripts per language.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for lang in sorted(set(batch["lang"])):
                words = [w for l, t in zip(batch["lang"], batch["text"]) if l == lang
                         for w in WORD.findall(t)]
                if not words:
                    continue
                seen = np.bincount(letter_sequences(words)[1], minlength=BUCKETS)
                scripts = np.bincount(word_scripts(words), minlength=len(SCRIPT_NAMES))
                both = np.concatenate([seen, scripts])  # scripts are counted after the buckets
                used = np.flatnonzero(both)
                yield {"lang": [lang] * len(used), "bucket": used.tolist(), "n": both[used].tolist()}

    counts = (map_batches(sample_texts(labelled, lang_col, text_col, per_language), run,
                          "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = counts["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    table = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    row = {lang: i for i, lang in enumerate(languages)}
    table[[row[n] for n in names], counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    seen, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    log_p = np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)
    # A script belongs to a language if at least one word in a hundred is written in it.
    return LanguageModel(languages, log_p, scripts * 100 >= scripts.sum(axis=1, keepdims=True))


def score_words(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log-probability of each word in each language, as words x languages."""
    owner, bucket = letter_sequences(words)
    scores = np.stack([np.bincount(owner, log_p[bucket], len(words)) for log_p in model.log_p], axis=1)
    fits = model.scripts[:, word_scripts(words)].T
    return np.where(fits | ~fits.any(axis=1, keepdims=True), scores, RULED_OUT)


def best_paths(texts: list[np.ndarray], scores: np.ndarray, penalty: float) -> list[np.ndarray]:
    """The best language of each word of each text, given the texts' word numbers.

    All texts move on by one word at a time, the longest first, so that each
    step is one array operation over the texts that still have words.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    flat = np.concatenate([texts[i] for i in order])
    start = np.cumsum(lengths) - lengths
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than t
    total = scores[flat[start]]
    stays, tops = [], []
    for t in range(1, lengths[0]):
        n = alive[t]
        before = total[:n]
        top = before.argmax(axis=1)
        switched = before[np.arange(n), top][:, None] - penalty
        stay = before >= switched
        total[:n] = np.where(stay, before, switched) + scores[flat[start[:n] + t]]
        stays.append(stay)
        tops.append(top.astype(np.int32))
    path = np.empty(len(flat), np.int32)
    state = total.argmax(axis=1).astype(np.int32)
    for t in range(lengths[0] - 1, 0, -1):
        n = alive[t]
        path[start[:n] + t] = state[:n]
        state[:n] = np.where(stays[t - 1][np.arange(n), state[:n]], state[:n], tops[t - 1])
    path[start] = state
    found: list[np.ndarray] = [path] * len(texts)
    for i, at, size in zip(order, start, lengths):
        found[i] = path[at:at + size]
    return found


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple]:
    """Language, share of letters in it, and spans of each text."""
    index: dict[str, int] = {}
    numbered = []
    for text in texts:
        words = WORD.findall(text)
        numbered.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64,
                                    len(words)))
    words = list(index)
    # Signs such as superscripts and fractions look like word characters but are no letters.
    letters = np.array([len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words], np.int64)
    some = [i for i, numbers in enumerate(numbered) if len(numbers) and letters[numbers].any()]
    result: list[tuple] = [(UNKNOWN, 0.0, [])] * len(texts)
    if not some or not model.languages:
        return result
    paths = best_paths([numbered[i] for i in some], score_words(words, model), penalty)
    for i, path in zip(some, paths):
        held = np.bincount(path, letters[numbered[i]], len(model.languages))
        best = int(held.argmax())
        edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        if len(edges) > 2:
            places = [m.span() for m in WORD.finditer(texts[i])]
        else:  # one span, from the first word to the last
            first, last = words[numbered[i][0]], words[numbered[i][-1]]
            places = {0: (texts[i].index(first), 0),
                      len(path) - 1: (0, texts[i].rindex(last) + len(last))}
            if len(path) == 1:
                places[0] = (places[0][1] - len(last), places[0][1])
        spans = [(places[a][0], places[b - 1][1], model.languages[path[a]])
                 for a, b in zip(edges, edges[1:])]
        result[i] = model.languages[best], float(held[best] / held.sum()), spans
    return result


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                    text_col: str = "text", penalty: float = 12.0) -> DataFrame:
    """Per row its id, ``lang_pred``, ``score`` and ``spans`` (start, end, lang).

    ``lang_pred`` is the language that holds most letters (the first by name
    among equals) and ``score`` its share of them. A switch of language within a
    text costs ``penalty`` in log-probability. Span positions are code points,
    the end exclusive.

    Null texts, texts without a letter and all texts under a model without
    languages are ``und`` with score 0 and no spans. Every row gives one row,
    repeated rows included; other columns are ignored.
    """
    rows = docs.select(column(id_col).alias(id_col), column(text_col).alias("text"))
    schema = T.StructType([
        T.StructField(id_col, rows.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("spans", SPANS)])

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            ids, texts, chars = [], [], 0
            for key, text in zip(batch[id_col], batch["text"]):
                ids.append(key)
                texts.append(text or "")
                chars += len(texts[-1])
                if chars >= CHARS_AT_ONCE:
                    yield labelled(ids, texts)
                    ids, texts, chars = [], [], 0
            if ids:
                yield labelled(ids, texts)

    def labelled(ids: list, texts: list[str]) -> dict:
        found = label_texts(texts, model, penalty)
        return {id_col: ids, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                "spans": [[dict(zip(("start", "end", "lang"), s)) for s in f[2]] for f in found]}

    return map_batches(rows, run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(column(id_col).cast("string")) % 5 == 0, F.lit(False))


def predict_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model trained on those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred",
                                               "score", "spans")
