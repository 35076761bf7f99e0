"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from matchday.functions import (compact_label, fold, name_contains,
                                name_equals, whole_number)
from matchday.functions.ids import is_whole_number


def test_names_match_ignoring_case_and_accents(spark):
    decomposed = unicodedata.normalize("NFD", "Ibrahimović")
    df = spark.createDataFrame([("Ibrahimović",), ("IBRAHIMOVIC",), (decomposed,),
                                (" Ibrahimovic",), ("Ibrahim",), (None,)], "n string")
    hits = df.where(name_equals("n", "ibrahimovic")).count()
    assert hits == 3  # leading space counts, prefix does not match
    assert df.where(name_equals("n", None)).count() == 6
    assert df.where(fold("n") == "ØSTER").count() == 0
    assert spark.createDataFrame([("Øster",)], "n string").where(
        name_equals("n", "oster")).count() == 1


def test_name_contains_with_wildcards(spark):
    df = spark.createDataFrame([("Estádio do Dragão",), ("Old Trafford",), ("Dragon Park",)],
                               "n string")
    assert {r.n for r in df.where(name_contains("n", "dragao")).collect()} == {
        "Estádio do Dragão"}
    assert df.where(name_contains("n", "DRAG_N")).count() == 1
    assert df.where(name_contains("n", "o%a")).count() == 3
    assert df.where(name_contains("n", None)).count() == 3


def test_compact_labels_round_half_up(spark):
    values = ["999999", "1000", "2.5", "0.49", "1250000", "1249999.99", "999.5", "170"]
    want = ["1000K", "1K", "3", "0", "1.3M", "1.2M", "1000", "170"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(15,2)")
    assert [r.l for r in df.select(compact_label("v").alias("l")).collect()] == want
    dbl = spark.createDataFrame([(2.5,), (999999.0,), (None,)], "v double")
    assert [r.l for r in dbl.select(compact_label("v").alias("l")).collect()] == [
        "3", "1000K", None]


def test_whole_numbers_from_text(spark):
    df = spark.createDataFrame([("12.0",), ("1.5",), ("abc",), (" 7 ",), ("",), (None,),
                                ("1d",), ("0",)], "t string")
    got = df.select(whole_number("t").alias("w"), is_whole_number("t").alias("ok")).collect()
    assert [r.w for r in got] == [12, None, None, 7, None, None, None, 0]
    assert [r.ok for r in got] == [True, False, False, True, False, None, False, True]


def test_folded_search_handles_decomposed_text_and_stroked_letters(spark):
    decomposed = unicodedata.normalize("NFD", "Estádio José Alvalade")
    df = spark.createDataFrame([(decomposed,), ("Łódź Arena",), ("Straße Park",), ("Øresund",)],
                               "n string")
    assert df.where(name_contains("n", "jose")).count() == 1
    assert df.where(name_contains("n", "LODZ")).count() == 1
    assert df.where(name_contains("n", "strasse")).count() == 1
    assert df.where(name_contains("n", "ore_und")).count() == 1


def test_whole_numbers_keep_their_sign(spark):
    df = spark.createDataFrame([("-3.0",), ("+4",), (".0",), ("5.",)], "t string")
    assert [r.w for r in df.select(whole_number("t").alias("w")).collect()] == [-3, 4, 0, 5]


def test_search_finds_names_of_any_alphabet(spark):
    names = ["Mỹ Đình", "Стадион Крестовский", "Άρης"]
    forms = [unicodedata.normalize(form, name) for name in names for form in ("NFC", "NFD")]
    df = spark.createDataFrame([(f,) for f in forms], "name string")
    plain = {"Mỹ Đình": "my dinh", "Стадион Крестовский": "крестовскии", "Άρης": "αρησ"}
    for name in names:
        for text in (name, name.lower(), name.upper(), unicodedata.normalize("NFD", name), plain[name]):
            found = {unicodedata.normalize("NFC", r.name)
                     for r in df.where(name_contains("name", text)).collect()}
            assert found == {name}, text
