"""Operations across documents, against plain models on small made-up tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from matchday.llm import lines, mixing, near_duplicates, nearest, signatures, templates, token_files
from matchday.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Rows of (id, text) or (id, text, source) as documents."""
    return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else None, None) for r in rows], DOCS)


def prose(rng, size):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(size))


def test_repeated_lines_equal_sql(spark):
    common, short = "A line that is long enough to count as repeated", "short line"
    rows = [(i, f"{common} \r\n{short}\nown {i}\n  {common.upper()}") for i in range(6)]
    rows += [(6, None), (7, ""), (8, "\n\n"), (5, rows[5][1]), (9, "ß" * 40 + "\nend")]
    docs = documents(spark, rows)
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == ["doc_id", "lang", "source", "n_chars", "text", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in kept.collect()}
    assert got[0] == (4, 2, f"{short}\nown 0") and got[5][1] == 0 and got[6] == (1, 0, "")
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toArrow())
    digests = kept.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256")
    assert sorted(map(tuple, digests.collect())) == sorted(con.sql(lines.REPEATED_LINES_SQL).fetchall())


def test_lines_of_the_whole_table(spark, sf001):
    con = duckdb.connect()
    con.sql(f"create view documents as from '{sf001}/documents.parquet'")
    assert (sorted(map(tuple, lines.deduplicate_documents(spark, sf001).collect()))
            == sorted(con.sql(lines.REPEATED_LINES_SQL).fetchall()))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    for high in (2, 12):
        bags = []
        for low in (0, 15):
            hashes = signatures.mix(np.arange(low, low + 50, dtype=np.uint64))
            order = np.argsort(hashes)
            bags.append((hashes[order], rng.integers(1, high, 50)[order]))
        rows = signatures.signatures(bags, 8000)
        assert (rows[0] == rows[1]).mean() == pytest.approx(signatures.overlap(*bags), abs=0.03)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = prose(rng, 120).split()
        for edits in (0, 0, 1, 2, 5, 9):
            words = list(base)
            for at in rng.sample(range(120), edits):
                words[at] = "zzz"
            texts.append(" ".join(words))
    texts += [None, "", "one two", "One, two!", "!!!", "!!!", "one two " * 9]
    rows = list(enumerate(texts))
    bags = [signatures.shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or signatures.overlap(bags[i], bags[j]) >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = documents(spark, rows)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(label))
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_blocks_of_a_large_group_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 5)
    base = prose(random.Random(6), 200).split()
    rows = [(i, " ".join(base[:i] + ["zzz"] + base[i + 1:])) for i in range(30)]
    got = near_duplicates.near_duplicate_classes(documents(spark, rows)).collect()
    assert {r.class_id for r in got} == {0}


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (102, 101), (7, 7)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


QUESTION = ("In the garden Anna picks 12 apples and then Anna gives 5 of them to Boris who already has 12 pears "
            "so how many kg do both carry home")


def test_leaks_with_other_names_and_numbers(spark):
    other = QUESTION.replace("Anna", "Clara").replace("12", "340").replace("5", "7").replace("Boris", "Dmitri")
    mixed = other.replace("Clara gives", "Vera gives").replace("has 340", "has 999")
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "too short")],
                                      "item_id long, text string")
    rows = [(1, f"Before. {QUESTION}. After."), (2, f"x {other} y"), (3, mixed), (4, None), (5, ""),
            (6, " ".join(QUESTION.split()[:9])), (7, "Anna picks apples"), (None, QUESTION), (1, "another text")]
    docs = documents(spark, rows)
    found = templates.find_leaks(docs, benchmark).collect()
    assert sorted((r.id or 0, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1)]
    kept = templates.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted(
        (i, t or "") for i, t in rows[2:7] + [rows[8]])
    assert templates.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_a_repeated_phrase_is_no_leak(spark):
    question = prose(random.Random(11), 20)
    phrase = " ".join(question.split()[:8])
    docs = documents(spark, [(1, " so it goes on ".join([phrase] * 12)), (2, f"{question} and {question}")])
    found = templates.find_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string"))
    assert [(r.id, r.coverage) for r in found.collect()] == [(2, 1.0)]


def test_leaks_where_two_values_became_one(spark):
    same = QUESTION.replace("12", "7").replace("5", "7")
    mixed = same.replace("Anna gives", "Vera gives").replace("Anna", "Clara").replace("Boris", "Dmitri")
    found = templates.find_leaks(documents(spark, [(1, same), (2, mixed)]),
                                 spark.createDataFrame([(1, QUESTION)], "item_id long, text string"))
    assert [r.id for r in found.collect()] == [1]


def test_leaks_of_short_items_names_and_other_letter_case(spark):
    items = ["Who wrote the old song?", "Anna Boris Clara Dmitri Emil Frida Gustav Hanna Igor 12 15 17 20",
             "Birds sing. Cats sleep. Dogs bark. Fish swim. Horses run. Bees hum."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(3 * i + j, f"so {form} it is") for i, item in enumerate(items)
            for j, form in enumerate((item, item.upper(), item.lower()))]
    clean = [(20, "Who wrote the new song?"), (21, "Anna Boris Clara 12 15"), (22, "Birds sing. Cats bark.")]
    found = templates.find_leaks(documents(spark, rows + clean), benchmark).collect()
    assert sorted((r.id, r.item_id, r.coverage) for r in found) == [(i, i // 3, 1.0) for i in range(9)]


def test_mixing_meets_its_targets(spark):
    rows = [(i, "x" * 9, "big" if i % 10 else None) for i in range(20000)]
    docs = documents(spark, rows).selectExpr("*", "7 as copy_no")
    mixed = mixing.mix_sources(docs, weights={"big": 1.0})
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"big"}
    mixed = mixing.mix_sources(docs, flatten=0.0, epochs=2.0)
    assert mixed.columns == docs.columns
    got = mixed.collect()
    shares = Counter(r.source for r in got)
    assert shares["big"] == pytest.approx(20000, rel=0.03) and shares[None] == pytest.approx(20000, rel=0.05)
    copies = Counter(Counter(r.doc_id for r in got if r.source is None).values())
    assert max(copies) > 15 and min(copies) < 5  # ten on average, spread as a Poisson number
    assert [r.doc_id for r in got] != sorted(r.doc_id for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_poisson_steps(spark):
    rates = spark.createDataFrame([(0.3,), (4.0,), (900.0,)], "rate double")
    for rate, steps in rates.select("rate", mixing.poisson_steps(rates["rate"])).collect():
        assert steps[-1] == pytest.approx(1.0) and sum(1 - s for s in steps) == pytest.approx(rate, rel=1e-6)


def small_tokenizer(words):
    """A tokenizer over given words, for the test."""
    tokenizer = Tokenizer(models.WordLevel({w: i for i, w in enumerate(words)}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    return tokenizer


def test_ranks_survive_coding():
    ranks = np.array([0, 1, 255, 256, 65535, 65536, 2 ** 24 - 1, 2 ** 24, 2 ** 32 - 1, 3], np.uint32)
    for size in range(len(ranks) + 1):
        control, data = (np.frombuffer(part, np.uint8) for part in token_files.pack_ranks(ranks[:size]))
        assert len(control) == (size + 3) // 4
        assert token_files.unpack_ranks(control, data, size).tolist() == ranks[:size].tolist()


def test_token_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 7)
    tokenizer = small_tokenizer(["?", "a", "<end>", "b", *map(str, range(400))])
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["a", "b", "a\nb", "c"] + [str(n) for n in range(400)], k=i % 9)))
            for i in rng.sample(range(-40, 60), 90)]
    rows += [(99, None), (100, "a"), (100, "a")]
    token_files.write_token_files(documents(spark, rows), str(tmp_path / "out"), tokenizer.to_str())
    got = token_files.read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    start = 0
    for (key, text), row in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = np.array(tokenizer.encode(text or "").ids + [2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (
            key, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "out")
    token_files.write_token_files(documents(spark, []), path, small_tokenizer(["?"]).to_str())
    assert token_files.read_token_files(spark, path).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    codes = rng.integers(0, 256, (400, 4), dtype=np.uint8)
    codes[100:200] = codes[0]  # many equal codes
    codes[200:230, 1:] = codes[0, 1:]
    table = [(i, bytes(c)) for i, c in enumerate(codes)] + [(400, None), (401, b"\x01"), (3, bytes(codes[3]))]
    frame = spark.createDataFrame([(i, bytearray(c) if c is not None else None) for i, c in table],
                                  "id long, code binary")
    got = {r.id: [tuple(n) for n in r.neighbors]
           for r in nearest.nearest_codes(frame.where("id % 20 = 0 or id > 399"), frame, k=7).collect()}
    assert got[400] == [] and got[401] == []
    for i in range(0, 400, 20):
        distance = np.unpackbits(codes ^ codes[i], axis=1).sum(axis=1)
        assert got[i] == sorted((int(d), j) for j, d in enumerate(distance) if j != i)[:7]


def test_sign_codes_of_odd_vectors(spark):
    rows = [(1, [0.5, -1.0, float("nan"), 2.0]), (2, None), (3, []), (4, [None, 1.0])]
    got = nearest.sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert {r.id: r.code and bytes(r.code) for r in got.collect()} == {1: b"\x90", 2: None, 3: None, 4: b"\x40"}
