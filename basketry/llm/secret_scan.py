"""Scan for credentials in plain and in encoded text."""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from basketry.llm.texts import map_texts

FIELDS = ("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
          "n_decoded bigint")
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
NAME_PARTS = ("passw", "secret", "token", "api")

URL_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64_WORD = 16
#: A line break, also one written as an escape, with the marks of quoted or commented lines.
BREAK = re.compile(r"[ \t]*+(?:[\r\n]|\\[rn])++[ \t>#*]*+")
#: Base64 over any number of lines, one of the first two with 16 characters.
BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{{1,15}}+{BREAK.pattern})?+[A-Za-z0-9+/_-]{{16,}}+"
                    rf"(?:{BREAK.pattern}[A-Za-z0-9+/_-]++)*+={{0,2}}")
URL_SAFE = str.maketrans("-_", "+/")
#: How gzip, bzip2, xz and zlib streams begin in base64.
PACKED = re.compile(r"H4sI|Qlpo|/Td6WFoA|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]")
PACKED_HEAD = 4096
#: Compressed bytes that are read at a time, and content that two parts of a large layer share.
FEED, OVERLAP = 1024, 65_536
DAMAGED = (zlib.error, OSError, lzma.LZMAError, EOFError)
#: ASCII characters in UTF-16 of either byte order; no credential is shorter.
UTF16 = re.compile(r"(?:[\t\n\r -~]\0){11,}[\t\n\r -~]?")

_HEX_MAP = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_BASE64_MAP = bytes(98 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_-") else 32 for b in range(256))


def plain_findings(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential written out in ``text``, by kind and place."""
    found = []
    low = text.lower()
    if any(part in low for part in NAME_PARTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"h" * 24 in text.encode("utf-8", "replace").translate(_HEX_MAP):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


class Layer:
    """Text with, for each of its characters, the span of the original it came from."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends

    @classmethod
    def inside(cls, text: str, start: int, end: int) -> Layer:
        """A decoded layer whose characters can't be told apart in the original."""
        return cls(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)))

    def span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())

    def key(self) -> tuple:
        digest = xxhash.xxh3_128_digest(self.text.encode("utf-8", "surrogatepass"))
        return digest, int(self.starts[0]), int(self.ends[-1])

    def replaced(self, parts: list[tuple[int, int, str, np.ndarray]]) -> Layer:
        """This layer with ``parts`` (start, end, new text, offset of each new character) put in."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new, offsets in parts:
            text += [self.text[at:start], new]
            edges = np.append(offsets, end - start) + start
            starts += [self.starts[at:start], self.starts[edges[:-1]]]
            ends += [self.ends[at:start], self.ends[edges[1:] - 1]]
            at = end
        return Layer("".join([*text, self.text[at:]]), np.concatenate([*starts, self.starts[at:]]),
                     np.concatenate([*ends, self.ends[at:]]))


def _url_decoded(layer: Layer) -> Iterator[Layer]:
    parts = []
    for m in URL_RUN.finditer(layer.text):
        raw = binascii.unhexlify(m[0].replace("%", ""))
        new = raw.decode("utf-8", "replace")
        if new.encode("utf-8", "replace") != raw:
            new = raw.decode("latin-1")
            sizes = np.ones(len(new), np.int64)
        else:
            sizes = np.array([len(c.encode()) for c in new], np.int64)
        parts.append((m.start(), m.end(), new, 3 * (np.cumsum(sizes) - sizes)))
    if parts:
        yield layer.replaced(parts)


def _unicode_decoded(layer: Layer) -> Iterator[Layer]:
    parts = []
    for m in ESCAPE.finditer(layer.text):
        code = int(m[4]) if m[4] else int(m[1] or m[2] or m[3], 16)
        if code < 0x110000:
            parts.append((m.start(), m.end(), chr(code), np.zeros(1, np.int64)))
    if parts:
        yield layer.replaced(parts)


def _utf16_decoded(layer: Layer) -> Iterator[Layer]:
    if "\0" in layer.text:
        for m in UTF16.finditer(layer.text):
            every = slice(m.start(), m.end(), 2)
            yield Layer(layer.text[every], layer.starts[every], layer.ends[every])


def _base64_bytes(token: str) -> bytes:
    token = token[:len(token) - (len(token) % 4 == 1)]
    return binascii.a2b_base64(token + "=" * (-len(token) % 4))


def _base64_decoded(layer: Layer, max_bytes: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """(content, starts, ends) of each base64 token.

    Where a token begins can't be told if a path, a word or a header line stands before it,
    so it is read from each of its first four characters, and compressed
    content from wherever it begins.  Every line is read by itself too, as it may
    be a token of its own.  Content is placed at the lines it came from.
    """
    if b"b" * BASE64_WORD not in layer.text.encode("utf-8", "replace").translate(_BASE64_MAP):
        return
    for m in BASE64.finditer(layer.text):
        edges = [m.start(), *(edge for b in BREAK.finditer(layer.text, *m.span()) for edge in b.span()), m.end()]
        spans = np.array([layer.span(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True)])
        lines = [layer.text[a:b].rstrip("=").translate(URL_SAFE) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        token = "".join(lines)
        stops = np.cumsum([len(line) for line in lines])

        def places(chars, column: int, stops=stops, spans=spans) -> np.ndarray:
            return spans[np.searchsorted(stops, chars, side="right"), column]

        for skip in range(4):
            data = _base64_bytes(token[skip:])
            first = np.arange(len(data)) * 4 // 3 + skip
            yield data, places(first, 0), places(first + 1, 1)
        for line, (start, end) in zip(lines, spans, strict=True):
            if len(lines) > 1 and len(line) >= BASE64_WORD:
                data = _base64_bytes(line)
                yield data, np.broadcast_to(start, len(data)), np.broadcast_to(end, len(data))
        for found in PACKED.finditer(token):
            at = found.start()
            if next(_unpacked(_base64_bytes(token[at:at + PACKED_HEAD]), max_bytes), None):
                for content, used in _unpacked(_base64_bytes(token[at:]), max_bytes):
                    yield (content, np.broadcast_to(places(at, 0), len(content)),
                           np.broadcast_to(places(at + (used - 1) * 4 // 3 + 1, 1), len(content)))


def _opener(head: bytes):
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and len(head) > 1 and (head[0] * 256 + head[1]) % 31 == 0:
        return zlib.decompressobj(47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if head[:6] == b"\xfd7zXZ\x00" else None


def _stream(data: bytes) -> Iterator[tuple[bytes, int]]:
    """(content, bytes used so far) of one compressed stream, bit by bit, up to where it is damaged."""
    opener, at = _opener(data), 0
    try:
        while at < len(data) and not opener.eof:
            content = opener.decompress(data[at:at + FEED])
            at += FEED
            yield content, min(at, len(data)) - len(opener.unused_data)
    except DAMAGED:
        # what the last bytes held before the damage is read byte by byte
        opener = _opener(data)
        opener.decompress(data[:at])
        try:
            for end in range(at, at + FEED):
                yield opener.decompress(data[end:end + 1]), len(data)
        except DAMAGED:
            return


def _unpacked(data: bytes, limit: int) -> Iterator[tuple[bytes, int]]:
    """(content, bytes used) of the compressed streams that ``data`` begins with.

    Content beyond ``limit`` bytes comes in parts that overlap, so that none of it has to be held whole.
    """
    held, used = bytearray(), 0
    while _opener(data[used:used + 6]):
        start = used
        for content, end in _stream(data[start:]):
            held += content
            used = start + end
            if len(held) > limit:
                yield bytes(held), used
                del held[:-OVERLAP]
        if used == start:
            break
    if held:
        yield bytes(held), used


def _opened(content: bytes, starts: np.ndarray, ends: np.ndarray, limit: int) -> Iterator[Layer]:
    """Decoded bytes as a layer, then what is compressed in them."""
    if content:
        yield Layer(content.decode("latin-1"), starts, ends)
        for inner, _ in _unpacked(content, limit):
            yield from _opened(inner, np.broadcast_to(starts.min(), len(inner)),
                               np.broadcast_to(ends.max(), len(inner)), limit)


def _inner_layers(layer: Layer, limit: int) -> Iterator[Layer]:
    for decoder in (_url_decoded, _unicode_decoded, _utf16_decoded):
        yield from decoder(layer)
    for content, starts, ends in _base64_decoded(layer, limit):
        yield from _opened(content, starts, ends, limit)


def decoded_findings(text: str, max_layer_bytes: int) -> set[tuple[str, int, int]]:
    """Findings in the encoded layers of ``text``, with spans of ``text`` itself.

    A worklist of layers runs until nothing new turns up.  Text layers have
    their URL and Unicode escapes replaced in place; each base64 token, on one line or
    several, opens further layers, which are decompressed where they can be, damaged ones up to
    the damage.  Credentials are ASCII, so Latin-1 shows them in any bytes but UTF-16, which is a
    layer of its own.  A layer with the same content from the same place is taken once, so
    content that decodes to itself ends.  Layers are made when their turn comes, and content beyond
    ``max_layer_bytes`` is read in overlapping parts.

    A credential that runs over a line break within base64 may be listed twice, as a
    whole and as the part on one line, since that line could be a token by itself.
    """
    if not ("\0" in text or "%" in text and URL_RUN.search(text) or ("\\" in text or "&#" in text) and ESCAPE.search(text)
            or b"b" * BASE64_WORD in text.encode("utf-8", "replace").translate(_BASE64_MAP)):
        return set()
    found: set[tuple[str, int, int]] = set()
    places = np.arange(len(text))
    work, seen = [iter([Layer(text, places, places + 1)])], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (key := layer.key()) not in seen:
            seen.add(key)
            if layer.text is not text:
                found |= {(kind, *layer.span(a, b)) for kind, a, b in plain_findings(layer.text)}
            work.append(_inner_layers(layer, max_layer_bytes))
    return found


def _listed(findings) -> str:
    ordered = sorted(findings, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def secret_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_layer_bytes: int = 64_000_000) -> DataFrame:
    """Credentials of each whole text, written out or inside encoded layers.

    Kinds: ``assign`` (a value of six characters or more given to a password,
    secret, token or API key), ``access`` (AKIA access keys) and ``hex`` (24 or
    more hexadecimal digits).  The counts and ``base_sha256`` cover what is
    written out; ``spans`` lists these and the ``n_decoded`` further ones found
    by decoding, as ``kind:start:end`` in code points of the text as it stands.

    One row per input row; a null or empty text has no findings.
    """
    def measure(texts: list) -> list:
        rows = []
        for text in texts:
            plain = plain_findings(text or "")
            more = decoded_findings(text or "", max_layer_bytes) - set(plain)
            kinds = [f[0] for f in plain]
            rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                         hashlib.sha256(_listed(plain).encode()).hexdigest(),
                         _listed([*plain, *more]), len(more)))
        return list(zip(*rows, strict=True))

    return map_texts(docs, id_col, text_col, FIELDS, measure)
