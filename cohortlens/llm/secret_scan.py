"""Find credentials in texts: plain patterns, and encodings confirmed by their structure.

Three patterns report what looks like a secret: assignments to a telling name, cloud
access ids and long hexadecimal runs.  Longer base64 and hexadecimal runs, in either case
and over several lines, are also decoded.  They are reported as a key or a signed token only if what comes out has the
structure of one: nested lengths that add up, or a header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_text, read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token")

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
LEAST_VALUE = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SIGNED_TOKEN = re.compile(r"ey(?<![A-Za-z0-9_-]ey)(?=([A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*))")
# Base64 of a key begins with one of two letters; its lines may be apart by blanks or escaped line breaks.
KEY_START = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/_].)|(?<=\\n.))[A-Za-z0-9+/_-]{39}")
KEY_LINE = re.compile(r"(?:\s|\\[rnt])*([A-Za-z0-9+/_-]+)")
INSIDE_KEY = re.compile(r"[A-Za-z0-9+/_]")
KEY_PADDING = re.compile(r"={0,2}")
HEX_KEY_START = re.compile(r"(?:30|6[Ff])(?<![0-9A-Fa-f]..)(?:(?:\s|\\[rnt])*[0-9A-Fa-f]){30}")
HEX_KEY_LINE = re.compile(r"(?:\s|\\[rnt])*([0-9A-Fa-f]+)")
INSIDE_HEX_KEY = re.compile(r"[0-9A-Fa-f]")
# A sequence that begins with a version or, if the key is encrypted, with the name of a method.
KEY_HEAD = re.compile(rb"\x30(?:LEN)(?:\x02\x01[\0\1]|\x30(?:LEN)\x06)|openssh-key-v1\0".replace(
    b"LEN", rb"[\0-\x7f]|\x81.|\x82..|\x83.{3}|\x84.{4}"), re.DOTALL)

SEQUENCE, INTEGER, OCTETS, METHOD = 0x30, 0x02, 0x04, 0x06
OPENSSH_MARK = b"openssh-key-v1\0"


def _der_item(data: bytes, at: int) -> tuple[int, bytes, int] | None:
    """Tag, content and end of the DER item at a position, or None if it isn't whole."""
    if at + 2 > len(data):
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > len(data):
            return None
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
    return (tag, data[at:at + size], at + size) if at + size <= len(data) else None


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        item = _der_item(data, at)
        if item is None:
            return None
        items.append(item[:2])
        at = item[2]
    return items


def _openssh_size(data: bytes) -> int:
    """Length of the OpenSSH key that ``data`` begins with, or 0; if it goes on, a length that it has at least."""
    at, parts = len(OPENSSH_MARK), 3  # cipher, key derivation and its options, each behind its length
    for counted in (False, True):
        if counted:  # then the public keys, behind their number, and the private part
            if at + 4 > len(data):
                return at + 4
            parts, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4
            if parts < 2:
                return 0
        for _ in range(parts):
            if at + 4 > len(data):
                return at + 4
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            if at > len(data):
                return at
    return at


def private_key_size(data: bytes) -> int:
    """Length of the private key that ``data`` begins with, or 0.

    A length beyond ``data`` says how much must be there before more can be told.  Keys are in DER (a version, then key material; or a method of encryption with its
    settings, then the encrypted key) or OpenSSH form.
    """
    if data.startswith(OPENSSH_MARK):
        return _openssh_size(data)
    width = data[1] & 0x7F if data[1:2] >= b"\x80" else 0
    size = 2 + width + (int.from_bytes(data[2:2 + width], "big") if width else data[1] if len(data) > 1 else 0)
    if data[:1] == bytes([SEQUENCE]) and width <= 4 and size > len(data):
        return size
    outer = _der_item(data, 0)
    inner = _der_items(outer[1]) if outer and outer[0] == SEQUENCE else None
    if not inner or len(inner) < 2:
        return 0
    if inner[0][0] == SEQUENCE:
        method = [kind for kind, _ in _der_items(inner[0][1]) or []]
        encrypted = method == [METHOD, SEQUENCE] and len(inner) == 2 and inner[1][0] == OCTETS and len(inner[1][1]) >= 16
        return outer[2] if encrypted else 0
    if inner[0] not in ((INTEGER, b"\0"), (INTEGER, b"\1")):
        return 0
    tag, content = inner[1]
    if tag == INTEGER:
        whole = len(inner) >= 6 and all(kind == INTEGER for kind, _ in inner[:6])
    elif tag == SEQUENCE:
        whole = bool(_der_items(content)) and len(inner) > 2 and inner[2][0] == OCTETS
    else:
        whole = tag == OCTETS and len(content) >= 16
    return outer[2] if whole else 0


def _from_base64(text: str) -> bytes:
    """The bytes of unpadded base64 in either alphabet; a character too many is left out."""
    plain = text.replace("-", "+").replace("_", "/")
    plain = plain[:len(plain) - (len(plain) % 4 == 1)]
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def _from_hex(text: str) -> bytes:
    """The bytes of hexadecimal digits; a digit too many is left out."""
    return bytes.fromhex(text[:len(text) - len(text) % 2])


class _Encoding(NamedTuple):
    start: re.Pattern
    line: re.Pattern
    inside: re.Pattern
    padding: re.Pattern
    decode: Callable[[str], bytes]
    digits: tuple[int, int]  # so many characters for so many bytes


ENCODINGS = (
    _Encoding(KEY_START, KEY_LINE, INSIDE_KEY, KEY_PADDING, _from_base64, (4, 3)),
    _Encoding(HEX_KEY_START, HEX_KEY_LINE, INSIDE_HEX_KEY, re.compile(""), _from_hex, (2, 1)))


def _encoded_keys(text: str, form: _Encoding) -> Iterator[tuple[int, int]]:
    """Spans of encoded private keys; a key's own lengths tell on which line it ends."""
    for start in form.start.finditer(text):
        if not KEY_HEAD.match(form.decode("".join(form.line.findall(start[0])))):
            continue
        lines, ends, at, length = [], [], start.start(), 0
        characters, count = form.digits
        needed, before = 1, 0
        while before < length or not lines:  # read only as far as the key says that it goes
            before = length
            while length < max(needed, 2 * before) and (line := form.line.match(text, at)):
                lines.append(line[1])
                at, length = line.end(), length + len(line[1])
                ends.append((length, at))
            needed = -(-characters * private_key_size(form.decode("".join(lines))) // count)
            if needed <= length:
                break
        if 0 < needed <= length:
            length, at = next(end for end in ends if end[0] >= needed)
            end = at - (length - needed)
            if not form.inside.match(text, end):
                yield start.start(), form.padding.match(text, end).end()


def is_signed_token(text: str) -> bool:
    """Whether the part before the first dot is a JSON object that names an algorithm."""
    try:
        header = json.loads(_from_base64(text.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all secrets, by start, then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("private_key", *span) for form in ENCODINGS for span in _encoded_keys(text, form)]
    found += [("signed_token", m.start(), m.end(1)) for m in SIGNED_TOKEN.finditer(text) if is_signed_token("ey" + m[1])]
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, mark: str = "[removed]") -> str:
    """The text with every secret, and what overlaps it, replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def secret_spans(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The id and ``spans`` (kind, start, end; in order) of every row.

    Null, empty and clean texts have no spans.  Repeated rows stay.
    """
    def of(value: str) -> tuple:
        spans = find_secrets(value)
        return [s[0] for s in spans], [s[1] for s in spans], [s[2] for s in spans]

    found = map_text(F.col(text), "kind array<string>, start array<long>, end array<long>", lambda: of)
    return docs.select(F.col(id_column), found.alias("_found")).select(
        id_column, F.arrays_zip("_found.kind", "_found.start", "_found.end").alias("spans"))


def without_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """All rows and columns, with secrets in the texts replaced and the length column kept true.

    Null texts stay null.
    """
    clean = map_text(F.col(text), "value string", lambda: lambda value: (redact(value),))["value"]
    docs = docs.withColumn(text, F.when(F.col(text).isNotNull(), clean))
    return docs.withColumn(length, F.length(text).cast("long")) if length in docs.columns else docs


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind, a digest of the plain patterns' spans and all spans of every document."""
    def of_kind(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
