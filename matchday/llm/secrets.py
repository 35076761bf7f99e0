"""Search for secrets, confirmed by their structure where they have one.

Three kinds are known by their look: assignments to a telling name, access key
ids and long hexadecimal runs. Others look like any base64 or hexadecimal text,
so they are decoded and their structure is parsed before they are reported: private
keys as nested ASN.1 values or length-prefixed fields, and signed tokens by
their header and claims.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.common import column, map_batches
from matchday.sources import read_table

# Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "token", "key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# Runs are matched whole, so a least length in the pattern drops exactly the short ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Both JSON parts begin with a brace, which a quote, a space or a line break follows.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]+)\.(e[wy][A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
PEM_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+(?:[nr/]|u003d))++)"
                     r"-----END (?:[A-Z]+ )*PRIVATE KEY-----")
# The same with its lines in comments or as strings of program code, and what may stand on such a line.
WRITTEN_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----([^-]++)-----END (?:[A-Z]+ )*PRIVATE KEY-----")
CODE_LINE = re.compile(r"""\s*(?:(?:[#*;>]+|//+)(?:\s+|$))?(?:[+.]?\s*["'`])?([A-Za-z0-9+/=]*)"""
                       r"""(?:\\+[nr])*["'`]?\s*[+,.;)\\]*\s*""")
# A key file that is itself written in base64: this is how a PEM header then begins.
ENCODED_FILE = re.compile(r"(?<![A-Za-z0-9+/])LS0tLS1CRUdJTi[A-Za-z0-9+/]*+(?:\r?\n[ \t]*[A-Za-z0-9+/]++)*+")
# Algorithms that encrypt a key with a password: object ids 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
PASSWORD_ALGORITHMS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
# Base64 of an ASN.1 sequence with a long length, or of the OpenSSH key marker.
BARE_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:MI|MH|MF|MC|MD|ME|MG|b3BlbnNzaC1rZXkt)"
                      r"[A-Za-z0-9+/]{40,}={0,2}")
# A further line of base64, after a line break that may be written as backslash and letter.
NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*([A-Za-z0-9+/]+={0,2})")
# What JSON and settings files write for line breaks, slashes and equals signs.
ESCAPED = re.compile(r"\\+(?:[nr]|u003d|(/))")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{80,}(?![0-9A-Fa-f])")

OPENSSH_MARK = b"openssh-key-v1\0"

FINDINGS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType())]))


def asn1_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of ASN.1 values that fill ``data`` exactly, else ``None``."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        fields.append((tag, data[at:at + size]))
        at += size
    return fields


def key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` seems to begin with; 0 if it begins with none."""
    if data.startswith(OPENSSH_MARK):
        at = len(OPENSSH_MARK)
        for step in range(6):  # cipher, key derivation, its options, count, public, private
            if at + 4 > len(data):
                return 0
            at += 4 + (0 if step == 3 else int.from_bytes(data[at:at + 4], "big"))
        return at
    if len(data) < 8 or data[0] != 0x30:
        return 0
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    size = int.from_bytes(data[2:2 + width], "big") if width else data[1]
    # A version comes first, or the algorithm of an encrypted key.
    return 2 + width + size if data[2 + width:4 + width] == b"\x02\x01" or data[2 + width] == 0x30 else 0


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is an RSA, elliptic-curve, PKCS#8 (also encrypted) or OpenSSH private key."""
    if data.startswith(OPENSSH_MARK):
        return key_size(data) == len(data)
    outer = asn1_fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    fields = asn1_fields(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    if tags == [0x30, 4]:
        algorithm = asn1_fields(fields[0][1])
        return bool(algorithm) and algorithm[0][0] == 6 and algorithm[0][1].startswith(PASSWORD_ALGORITHMS)
    if len(tags) < 3 and tags != [2, 4] or tags[0] != 2 or len(fields[0][1]) != 1:
        return False
    if tags[:3] == [2, 0x30, 4]:  # version, algorithm, key
        algorithm = asn1_fields(fields[1][1])
        return bool(algorithm) and algorithm[0][0] == 6
    return tags == [2] * 9 or tags[:2] == [2, 4] and fields[0][1] == b"\x01"


def decoded(text: str) -> bytes | None:
    """Bytes of a base64 text in either alphabet, or ``None`` if it is not one."""
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return None


def wrapped_key_end(text: str, first: re.Match) -> int | None:
    """Where a bare private key ends that goes on over the lines after ``first``."""
    coded, at = first[0], first.end()
    start = decoded(coded[:len(coded) // 4 * 4]) or b""
    ssh = start.startswith(OPENSSH_MARK)  # its size stands further on
    wanted = 0 if ssh else -(-key_size(start) * 4 // 3)
    if not ssh and not wanted:
        return None
    lines, ends, length = [coded], {}, len(coded)
    while (ssh or length < wanted) and not lines[-1].endswith("=") and (line := NEXT_LINE.match(text, at)):
        lines.append(line[1])
        at = line.end()
        length += len(line[1].rstrip("="))
        ends[length] = at
    coded = "".join(lines).rstrip("=")
    if ssh:
        whole = coded if lines[-1].endswith("=") else coded[:len(coded) // 4 * 4]
        wanted = -(-key_size(decoded(whole) or b"") * 4 // 3)
    return ends[wanted] if wanted in ends and is_private_key(decoded(coded[:wanted]) or b"") else None


def written_key(body: str) -> bool:
    """Whether the lines between a key's header and footer hold one once comment signs and quotes are gone."""
    lines = [CODE_LINE.fullmatch(line) for line in body.splitlines()]
    return all(lines) and is_private_key(decoded("".join(line[1] for line in lines)) or b"")


def encoded_file_end(text: str, found: re.Match) -> int | None:
    """Where the base64 of a key file ends, or ``None`` if it holds no private key.

    The end is that of the line with the key's last character, padding included.
    """
    lines = [(m.end(), m[0]) for m in re.finditer(r"[A-Za-z0-9+/]+", found[0])]
    coded = "".join(line for _, line in lines)
    content = (decoded(coded[:-1] if len(coded) % 4 == 1 else coded) or b"").decode("latin-1")
    ends = [m.end() for m in PEM_KEY.finditer(content)
            if is_private_key(decoded("".join(ESCAPED.sub(r"\1", m[1]).split())) or b"")]
    if not ends:
        return None
    wanted, length = -(-ends[-1] * 4 // 3), 0
    for end, line in lines:
        length += len(line)
        if length >= wanted:
            break
    end += found.start()
    return end + len(text[end:end + 2]) - len(text[end:end + 2].lstrip("="))


def json_object(text: str) -> dict:
    """The JSON object that a base64 text holds; empty if it holds none."""
    try:
        value = json.loads(decoded(text) or b"")
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def find_in_text(text: str) -> list[tuple[str, int, int]]:
    """All findings in a text as (kind, start, end) in code points, by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("token", *m.span()) for m in SIGNED_TOKEN.finditer(text)
              if isinstance(json_object(m[1]).get("alg"), str) and json_object(m[2])]
    pem = [m.span() for m in PEM_KEY.finditer(text)
           if is_private_key(decoded("".join(ESCAPED.sub(r"\1", m[1]).split())) or b"")]
    known = set(pem)
    pem = sorted(pem + [m.span() for m in WRITTEN_KEY.finditer(text) if m.span() not in known and written_key(m[1])])
    files = [(m.start(), end) for m in ENCODED_FILE.finditer(text) if (end := encoded_file_end(text, m))]
    bare: list[tuple[int, int]] = []
    inside = iter(pem)
    block = next(inside, None)
    done = 0  # end of the last bare key
    for m in sorted([*BARE_KEY.finditer(text), *HEX_KEY.finditer(text)], key=re.Match.start):
        while block and block[1] <= m.start():
            block = next(inside, None)
        if block and block[0] <= m.start() or m.start() < done:
            continue
        data = decoded(m[0]) if m.re is BARE_KEY else bytes.fromhex(m[0][:len(m[0]) // 2 * 2])
        end = m.end() if is_private_key(data or b"") else (
            wrapped_key_end(text, m) if m.re is BARE_KEY else None)
        if end:
            bare.append((m.start(), end))
            done = end
    found += [("key", *span) for span in pem + files + bare]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``findings``: kind, start and end of every secret in the text.

    Kinds are ``assign`` (a value of six or more characters given to a telling
    name), ``access`` (access key ids), ``hex`` (24 or more hexadecimal digits),
    ``token`` (signed tokens whose header names an algorithm and whose claims
    parse) and ``key`` (private keys whose nested lengths all fit, in PEM, bare
    base64 or hexadecimal; line breaks may be escaped as in JSON, lines may be comments or
    strings of program code, and a whole key file may be in base64). Positions are code points, the end exclusive.

    Null and empty texts have no findings. Every row gives one row, repeated
    rows included; other columns are ignored.
    """
    rows = docs.select(column(id_col).alias(id_col), column(text_col).alias("text"))
    schema = T.StructType([T.StructField(id_col, rows.schema[id_col].dataType),
                           T.StructField("findings", FINDINGS)])

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {id_col: batch[id_col],
                   "findings": [[dict(zip(("kind", "start", "end"), f)) for f in find_in_text(t)]
                                if t else [] for t in batch["text"]]}

    return map_batches(rows, run, schema)


def count_of(kind: str) -> Column:
    """Number of findings of one kind."""
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")


def listed(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of the kinds known by look, a digest of them, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    looks = KINDS[:3]
    base = F.filter("findings", lambda f: f["kind"].isin(*looks))
    return found.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in looks],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
