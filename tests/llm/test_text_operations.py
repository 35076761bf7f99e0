"""Operations that look at one text at a time; all texts here are made up for the tests."""

from __future__ import annotations

import base64
import json
import random

import pytest

from matchday.llm import html_text, language, licenses, secrets


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    words = {"aa": ["kanto", "belira", "sorumi", "tavelo"], "bb": ["schrug", "plintz", "wurgstep", "krelt"],
             "ru": ["слово", "дерево", "окно"]}
    rows = [(" ".join(rng.choices(words[lang], k=20)), lang) for lang in words for _ in range(30)]
    return language.train_languages(spark.createDataFrame(rows + [(None, "aa"), ("x", None)],
                                                          "text string, lang string"))


def test_language_of_whole_and_mixed_texts(spark, languages):
    first, second = "kanto belira sorumi tavelo " * 3, "schrug plintz wurgstep krelt " * 2
    rows = [(1, first), (2, second), (3, first + second), (4, None), (5, "12 + 30 = ²"), (6, "окно 7"),
            (6, "окно 7"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "'q' as lang")
    got = language.label_languages(docs, languages).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (1, 2, 3, 4, 5, 6, None)] == ["aa", "bb", "aa", "und", "und", "ru", "und"]
    assert [s.lang for s in by_id[3].spans] == ["aa", "bb"]
    assert by_id[3].spans[1].start == len(first) and 0.5 < by_id[3].score < 0.6
    assert by_id[1].score == 1.0 and by_id[4].score == 0.0 and by_id[5].spans == []


def test_best_path_equals_trying_all(languages):
    np = language.np
    rng = np.random.default_rng(3)
    for size in (1, 2, 5):
        scores = rng.normal(size=(size, 3)) * 3
        path = language.best_paths([np.arange(size)], scores, 1.5)[0]

        def value(p):
            return sum(scores[i, s] for i, s in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))

        best = max(value(np.unravel_index(i, (3,) * size)) for i in range(3 ** size))
        assert value(path) == pytest.approx(best)


def test_no_labelled_text_makes_everything_unknown(spark):
    model = language.train_languages(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert language.label_languages(docs, model).first().lang_pred == "und"


def test_secrets_by_look():
    # Invented values, not real credentials.
    text = 'Token: "abc123" password=longer secret=short AKIA' + "Q" * 16 + " " + "0f" * 12 + " " + "0f" * 11
    kinds = [(k, text[s:e]) for k, s, e in secrets.find_in_text(text)]
    assert kinds == [("assign", 'Token: "abc123'), ("assign", "password=longer"),
                     ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
    # The first name takes the second as its value, which is then too short to count.
    assert secrets.find_in_text("password:token:abcdef12") == []


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


def test_secrets_by_structure():
    # A key with the right structure and meaningless numbers, made up for the test.
    number = der(2, bytes(range(1, 60)))
    key = der(0x30, der(2, b"\0") + number * 8)
    coded = base64.b64encode(key).decode()
    assert secrets.is_private_key(key) and not secrets.is_private_key(key[:-1])
    assert not secrets.is_private_key(der(0x30, number * 3))
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{coded[:64]}\n{coded[64:]}\n-----END RSA PRIVATE KEY-----"
    assert secrets.find_in_text(f"x {pem} y") == [("key", 2, 2 + len(pem))]
    assert secrets.find_in_text(f"({coded})") == [("key", 1, 1 + len(coded))]
    assert secrets.find_in_text(f"({coded[:-8]})") == []
    assert ("key", 0, 2 * len(key)) in secrets.find_in_text(key.hex())

    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    assert secrets.find_in_text(token) == [("token", 0, len(token))]
    assert secrets.find_in_text(f"{part({'typ': 'none'})}.{part({'sub': 'nobody'})}.c2ln") == []


def test_secrets_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "ä token=abcdefg")],
                                 "doc_id long, text string").selectExpr("*", "3 as findings")
    got = secrets.find_secrets(docs).collect()
    assert len(got) == 4 and [tuple(f) for r in got for f in r.findings] == [("assign", 2, 15)]


def test_page_layout():
    page = """<!doctype html><html><head><title>no</title><style>p{}</style></head><body>
      <h1>Title &amp; more</h1><p>one  <b>two</b><p>three<br>four
      <div hidden>no</div><span style="display: none">no</span><script>no()</script>
      <ul><li>first<li>second<ol><li>inner</ol></ul>
      <table><tr><th>name<th>n</tr><tr><td>long name<td>12<tr><td colspan=2>both</table>
      <pre>  a\n b</pre></body></html>"""
    assert html_text.page_text(page).split("\n") == [
        "Title & more", "", "one two", "", "three", "four", "", "- first", "- second", "",
        "  1. inner", "", "name       n", "long name  12", "both", "", "  a", " b"]


def test_pages_of_odd_rows(spark):
    deep = "<div><i>" * 5000 + "end"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "a < b </p></table>"), (3, deep), (None, "<p")],
                                  "page_id long, html string").selectExpr("*", "'x' as text")
    got = [(r.page_id, r.text) for r in html_text.extract_text(pages).collect()]
    assert got[:4] == [(1, None), (2, ""), (3, "a < b"), (3, "end")] and got[4][0] is None


def test_alignment_is_a_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.choice("abcdefghij") for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    words = [str(i) for i in range(30)]
    assert len(licenses.align(words[:10] + ["new"] + words[12:], words)) == 28


def test_license_notices(spark):
    notice = next(text for name, _, text in licenses.NOTICES if name == "ISC")
    changed = notice.replace("this software", "the program").replace("hereby", "")
    text = f"Some words. Licensed under the MIT License. {'filler ' * 50}\n{changed} Licensed under the Foo License."
    rows = [(1, text), (2, None), (3, ""), (4, "the license under version"), (4, "the license under version")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [[f.license for f in r.licenses] for r in got]
    assert found == [["MIT", "ISC"], [], [], [], []]
    first, second = got[0].licenses
    assert text[first.start:first.end] == "Licensed under the MIT License" and second.coverage < 1


@pytest.mark.parametrize("between", [" ", ". See the docs. ", "\n\nCopyright of somebody else\n\n"])
@pytest.mark.parametrize("n", [1, 2, 3, 40])
def test_notices_in_a_row_are_all_found(n, between):
    known = licenses.templates(licenses.NOTICES)
    full = next(text for _, needed, text in licenses.NOTICES if needed == "sublicense")
    for notice in ("Licensed under the MIT License", full.rstrip(".")):
        text = f"See the docs. {between.join([notice] * n)}. See the docs."
        found = licenses.find_notices(text, known, 0.8)
        assert [(name, text[start:end]) for name, start, end, _ in found] == [("MIT", notice)] * n


def test_incomplete_notices_in_a_row_stay_apart():
    known = licenses.templates(licenses.NOTICES)
    text = "Licensed under MIT License. Licensed under the Foo License. Licensed under the MIT License."
    found = licenses.find_notices(text, known, 0.8)
    assert [text[start:end] for _, start, end, _ in found] == [
        "Licensed under MIT License", "Licensed under the MIT License"]


def test_each_notice_gives_its_own_license():
    known = licenses.templates(licenses.NOTICES)
    notices = [(name, text) for name, _, text in licenses.NOTICES] + [
        ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
        ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
        ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
        ("GPL-3.0", "This library is licensed under the GNU General Public License, version 3"),
        ("EPL-2.0", "Licensed under the Eclipse Public License 2.0"), ("Unlicense", "Released under the Unlicense"),
        ("CC0-1.0", "Released under CC0 1.0"), ("Zlib", "Released under the zlib License"),
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
        ("BSD-3-Clause", "Released under the BSD 3-Clause License"), ("BSD", "Released under the BSD License"),
        ("ISC", "Released under the ISC License")]
    for name, text in notices:
        found = licenses.find_notices(f"See the docs. {text} See the docs.", known, 0.8)
        assert [f[0] for f in found] == [name], text


def test_copies_do_not_shrink_the_sample(spark):
    rows = [("same text", "aa")] * 3000 + [(f"text {i}", "aa") for i in range(100)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    sample = language.sample_texts(labelled, "lang", "text", 50).collect()
    assert 30 <= len(sample) == len(set(sample)) <= 70


def test_private_keys_over_several_lines():
    # Keys with the right structure and meaningless numbers, made up for the test.
    def field(content):
        return len(content).to_bytes(4, "big") + content

    ssh = (secrets.OPENSSH_MARK + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(bytes(range(51)))
           + field(bytes(range(130))))
    for key in (der(0x30, der(2, b"\0") + der(2, bytes(range(1, 60))) * 8), ssh):
        coded = base64.b64encode(key).decode()
        for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n"):
            body = line_break.join(coded[i:i + 64] for i in range(0, len(coded), 64))
            pem = f"-----BEGIN PRIVATE KEY-----{line_break}{body}{line_break}-----END PRIVATE KEY-----"
            for found in (pem, pem.replace("/", "\\/").replace("=", "\\u003d"), body):
                text = f'{{"k": "x{line_break}{found}{line_break}end of it"}}'
                start = text.index(found)
                assert [f for f in secrets.find_in_text(text) if f[0] == "key"] == [
                    ("key", start, start + len(found))], text
            assert secrets.find_in_text(body[:-9]) == []


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><h1>Hello</h1><p>text", "Hello\n\ntext"),
    ("<head><meta charset=utf-8>\n<style>p{}</style> Hello <b>you</b>", "Hello you"),
    ("<head><template><p>no</p></template><noscript><img></noscript></head>yes", "yes"),
    ("<p>before <svg/> after</p><p><svg><path d=''/></svg>end", "before after\n\nend")])
def test_open_heads_and_empty_drawings_hide_nothing_else(page, text):
    assert html_text.page_text(page) == text


def test_private_keys_in_code_and_encoded_files():
    # Keys with the right structure and meaningless numbers, made up for the test.
    plain = der(0x30, der(2, b"\0") + der(2, bytes(range(1, 60))) * 8)
    by_password = bytes.fromhex("2a864886f70d01050d")
    encrypted = der(0x30, der(0x30, der(6, by_password) + der(0x30, b"")) + der(4, bytes(range(200))))
    digest = der(0x30, der(0x30, der(6, bytes.fromhex("608648016503040201")) + der(5, b"")) + der(4, bytes(32)))
    assert secrets.is_private_key(encrypted) and not secrets.is_private_key(digest)
    for key, kind in ((plain, ""), (encrypted, "ENCRYPTED ")):
        coded = base64.b64encode(key).decode()
        lines = [f"-----BEGIN {kind}PRIVATE KEY-----", *[coded[i:i + 64] for i in range(0, len(coded), 64)],
                 f"-----END {kind}PRIVATE KEY-----"]
        for before, after in (("# ", ""), ("// ", ""), (" * ", ""), ('    "', '\\n" +'), ("+ '", "',"), ('"', '\\n"')):
            text = "x = 1\n" + "\n".join(before + line + after for line in lines) + "\ny = 2"
            span = text.index("-----BEGIN"), text.index(lines[-1]) + len(lines[-1])
            assert secrets.find_in_text(text) == [("key", *span)], text
            assert secrets.find_in_text(text.replace(coded[64:128], coded[64:120])) == []
        for file in ("\n".join(lines), "\n".join(lines) + "\n", "\n".join(lines) + "\n\n"):
            encoded = base64.b64encode(file.encode()).decode()
            wrapped = "\n  ".join(encoded[i:i + 76] for i in range(0, len(encoded), 76))
            for found in (encoded, wrapped):
                text = f"tls.key: {found}\n\nend of it"
                assert secrets.find_in_text(text) == [("key", 9, 9 + len(found))]
    certificate = base64.b64encode(b"-----BEGIN CERTIFICATE-----\n" + b"QUJD" * 40).decode()
    assert secrets.find_in_text(certificate) == []


@pytest.mark.parametrize("header", ['{"alg":"HS256"}', '{ "alg": "HS256" }', '{\n  "alg": "HS256"\n}'])
def test_signed_tokens_with_spaces_in_their_header(header):
    # An invented token that nobody issued.
    token = ".".join(base64.urlsafe_b64encode(t.encode()).decode().rstrip("=") for t in (header, '{ "sub": "x" }', "signed"))
    assert secrets.find_in_text(f"<{token}>") == [("token", 1, 1 + len(token))]


def test_random_base64_is_no_key():
    rng = random.Random(5)
    for _ in range(300):
        text = "MII" + base64.b64encode(rng.randbytes(300)).decode() + "\nLS0tLS1CRUdJTi" + base64.b64encode(
            rng.randbytes(90)).decode()
        assert [f for f in secrets.find_in_text(text) if f[0] in ("key", "token")] == []


@pytest.mark.parametrize("name, notice", [
    ("MIT", "SPDX-License-Identifier: MIT"), ("Apache-2.0", "License: Apache-2.0"), ("MIT", "MIT licensed"),
    ("MIT", "Licensed under MIT"), ("GPL-3.0", "Released under GPLv3"), ("MPL-2.0", "Licensed under the MPL 2.0")])
def test_short_license_notices(name, notice):
    known = licenses.templates(licenses.NOTICES)
    text = f"See the docs. {notice}. See the docs. {notice}."
    found = licenses.find_notices(text, known, 0.8)
    assert [(f[0], text[f[1]:f[2]]) for f in found] == [(name, notice)] * 2
    apart = " indeed ".join(notice.split(" ", 1)) if " " in notice else notice
    assert licenses.find_notices(apart, known, 0.8) == []
