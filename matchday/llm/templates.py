"""Documents that give away benchmark questions, also with other names and numbers.

Texts become templates: numbers, units and capitalised words turn into typed
placeholders. Windows of a document's template are joined by hash with those of
the benchmark. Where they meet, the values in the placeholders are compared:
the same question with other values replaces each value in one way throughout,
while a chance match of common phrases does not. Windows of the plain words, in
lower case, find what is copied word for word: also short questions, lists of names
or figures, and copies in other letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import ROW, column, field, packed, stored, text_key, unpacked
from matchday.sources import read_table

# Units of measure, time and money that stand for one another in a question.
UNITS = (
    "mm", "cm", "km", "metre", "metres", "meter", "meters", "mile", "miles", "foot", "feet",
    "inch", "inches", "yard", "yards", "mg", "kg", "gram", "grams", "ton", "tons", "tonnes",
    "pound", "pounds", "ounce", "ounces", "ml", "litre", "litres", "liter", "liters", "gallon",
    "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week",
    "weeks", "month", "months", "year", "years", "dollar", "dollars", "cent", "cents", "euro",
    "euros", "percent", "degrees", "mph", "kmh", "watt", "watts", "volt", "volts")

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"

# The benchmark's windows are broadcast up to this number (about 100 MB).
BROADCAST_WINDOWS = 2_000_000


def words_of(text: Column) -> Column:
    """Words and numbers of a text, without punctuation."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)*"), F.lit(0))


def placeholder(word: Column) -> Column:
    """The template form of a word: a typed placeholder or the word in lower case."""
    low = F.lower(word)
    return (F.when(word.rlike(r"^\p{N}"), NUMBER).when(low.isin(*UNITS), UNIT)
            .when(word != low, NAME).otherwise(low))


def plain_hashes(words: Column) -> Column:
    """Hashes of words in any letter case, unlike those of template forms."""
    return F.transform(words, lambda w: F.xxhash64(F.lit("plain"), F.lower(w)))


def is_slot(form: Column) -> Column:
    """Whether a template form is a placeholder."""
    return form.isin(NUMBER, UNIT, NAME)


def window_hashes(hashes: Column, size: int) -> Column:
    """Hash of each run of ``size`` entries; none for shorter arrays."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(1)))
    return F.when(F.size(hashes) >= size, F.transform(
        starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(size))))).otherwise(
            F.array().cast("array<bigint>"))


def benchmark_items(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """``item, item_id, item_words, windows, plain`` of each different benchmark text.

    ``windows`` are hashes of template windows and ``plain`` those of plain words,
    of which a text shorter than a window has one over all its words.
    """
    texts = (benchmark.select(column(item_col).alias("item_id"), column(text_col).alias("text"))
             .where("text is not null").distinct()
             .select("item_id", words_of(F.col("text")).alias("item_words")))
    forms = texts.withColumn("forms", F.transform("item_words", placeholder))
    hashes = (forms.withColumn("hashes", F.transform("forms", lambda f: F.xxhash64(f)))
              .withColumn("plain", plain_hashes(F.col("item_words"))))
    plain = F.when(F.size("plain").between(1, window - 1), F.array(F.xxhash64("plain"))).otherwise(
        window_hashes(F.col("plain"), window))
    # Windows that are mostly placeholders say too little about a question.
    told = F.transform(window_hashes(F.col("hashes"), window), lambda h, i: F.when(
        F.size(F.filter(F.slice("forms", i + 1, F.lit(window)), lambda f: ~is_slot(f))) * 2 >= window, h))
    return stored(hashes.select("item_id", "item_words", told.alias("windows"), plain.alias("plain"))
                  .withColumn("item", F.monotonically_increasing_id()), "benchmark_items")


def slots_agree(pairs: Column) -> Column:
    """Whether each of our values always meets the same value; two of ours may meet one."""
    return F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["ours"])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               window: int = 8, coverage: float = 0.5) -> DataFrame:
    """``id, text_key, item_id, coverage`` of documents that hold a benchmark item.

    An item is held when at least the share ``coverage`` of its windows of
    ``window`` words is found, word for word in any letter case or with other
    but consistent values. The share is taken of all its windows, or of those
    that are not mostly names and numbers if it is larger there. An item of
    fewer words than a window is held where all its words stand in a row, so one
    of a word or two is held by many texts. ``text_key`` tells rows apart that
    share an id.

    Null and empty texts match nothing. Repeated rows count once; an empty table
    on either side gives an empty result.
    """
    items = benchmark_items(benchmark, item_col, item_text_col, window)
    known = stored(items.select("item", F.lit(False).alias("is_plain"),
                                F.posexplode("windows").alias("item_pos", "hash"))
                   .union(items.select("item", F.lit(True), F.posexplode("plain")))
                   .where("hash is not null"), "benchmark_windows")
    # Window lengths in plain words: at most ``window`` different ones.
    lengths = [row[0] for row in items.where(F.size("item_words") > 0).select(
        F.least(F.size("item_words"), F.lit(window))).distinct().collect()]
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    keyed = rows.withColumn("key", text_key(F.coalesce("text", F.lit(""))))
    hashed = (keyed.where("text is not null").select("id", "key", words_of(F.col("text")).alias("words"))
              .select("id", "key", F.transform("words", lambda w: F.xxhash64(placeholder(w))).alias("hashes"),
                      plain_hashes(F.col("words")).alias("plain")))
    # Template windows come first, so that their place in the list is that in the text.
    windows = F.concat(window_hashes(F.col("hashes"), window),
                       *[window_hashes(F.col("plain"), length) for length in sorted(lengths)])
    seen = hashed.select("id", "key", F.posexplode(windows).alias("pos", "hash"))
    # Template matches that keep the same distance belong to one passage.
    shift = F.when(~F.col("is_plain"), F.col("pos") - F.col("item_pos"))
    found = stored(seen.join(known, "hash").groupBy("id", "key", "item", shift.alias("shift"))
                   .agg(F.collect_set("item_pos").alias("matched"), F.min("item_pos").alias("first"),
                        F.max("item_pos").alias("last")), "benchmark_runs")
    runs = found.where("shift is not null")
    texts = (keyed.join(runs.select(F.col("id").alias("run_id"), F.col("key").alias("run_key")).distinct(),
                        F.col("id").eqNullSafe(F.col("run_id")) & (F.col("key") == F.col("run_key")),
                        "left_semi")
             .dropDuplicates(["id", "key"])
             .select(F.col("id").alias("text_id"), F.col("key").alias("text_key"),
                     words_of(F.col("text")).alias("words")))
    length = F.col("last") - F.col("first") + window
    aligned = F.arrays_zip(
        F.slice("item_words", F.col("first") + 1, length).alias("ours"),
        F.slice("words", F.col("first") + F.col("shift") + 1, length).alias("theirs"))
    slots = F.filter(aligned, lambda p: is_slot(placeholder(p["ours"]))
                     & (placeholder(p["ours"]) == placeholder(p["theirs"])))
    agreed = (runs.join(texts, F.col("id").eqNullSafe(F.col("text_id"))
                        & (F.col("key") == F.col("text_key")))
              .join(items.select("item", "item_words"), "item")
              .where(slots_agree(slots)).select("id", "key", "item", "matched"))
    # A window counts once, however often the document repeats it.
    places = (found.where("shift is null").select("id", "key", "item", "matched").union(agreed)
              .select("id", "key", "item", F.explode("matched").alias("place")).distinct())
    telling = F.get("windows", F.col("place")).isNotNull()
    judged = places.join(items.where(F.size("plain") > 0).select(
        "item", "item_id", F.size("plain").alias("n_windows"), F.size(F.filter(
            "windows", lambda h: h.isNotNull())).alias("n_telling"), "windows"), "item").select(
                "id", "key", "item", "item_id", "n_windows", "n_telling", telling.alias("telling"))
    return (judged.groupBy("id", "key", "item", "item_id", "n_windows", "n_telling")
            .agg(F.greatest(F.count("*") / F.col("n_windows"), F.when(
                F.col("n_telling") > 0, F.count_if("telling") / F.col("n_telling"))).alias("coverage"))
            .where(F.col("coverage") >= coverage)
            .select("id", F.col("key").alias("text_key"), "item_id", "coverage"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", **settings) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are.

    See :func:`find_leaks` for what counts and for its ``settings``; rows
    without text stay.
    """
    leaks = stored(find_leaks(docs, benchmark, id_col, text_col, **settings)
                   .select("id", "text_key").distinct(), "leaks")
    rows = packed(docs).select(ROW, text_key(F.coalesce(field(text_col), F.lit(""))).alias("key"))
    clean = rows.join(leaks, field(id_col).eqNullSafe(F.col("id"))
                      & (F.col("key") == F.col("text_key")), "left_anti")
    return unpacked(clean, docs.columns)


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds benchmark items, with the items and the largest share found."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.groupBy(F.col("id").alias("doc_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
