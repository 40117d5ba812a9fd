"""Secrets in texts: known formats, and strings that compress badly where a secret is expected.

Known formats are assignments to password-like names, access keys and long
hexadecimal strings. Beyond them, strings with a letter are candidates near
words such as ``password`` or ``credential``, and after another secret, so that
a key of many lines is found whole. A candidate is
compressed with the text around it, by zstandard primed with a dictionary of
ordinary identifiers; what it adds to the compressed size of that text alone is
its novelty. Names, repeated values and identifiers add little, random keys
nearly their whole length. Candidates are runs of letters, digits and ``+/_=-``;
text between blanks and quotes that has none is a candidate as a whole, so
passwords with punctuation are found too.

Spans are ``(kind, start, end)`` in code points, end exclusive. Defined
results: a null text counts as empty and has no spans; matches of one kind do
not overlap, those of different kinds may; novel strings never overlap a known
format; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
#: Compressed bytes that each character of a reported string adds at least.
MIN_NOVELTY = 0.7
#: The same for strings without a digit or with punctuation, where long words and addresses come close to random letters.
MIN_LETTER_NOVELTY = 0.8

_ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Words near which a secret is expected.
_SENSITIVE = ("passw", "passphrase", "pwd", "secret", "token", "key", "credential", "auth", "bearer", "private")
_NEAR = re.compile("|".join(_SENSITIVE), re.ASCII | re.IGNORECASE)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
#: Text between blanks, quotes and angle brackets.
_CHUNK = re.compile(r"[!#-&(-;=?-_a-~]{12,}")
#: Characters before a candidate that hold a sensitive word or the end of another secret, and around a candidate that it is compressed with.
_REACH, _AROUND = 40, 200

#: Identifiers that ordinary code and configuration use near secrets.
_IDENTIFIERS = """
access_token refresh_token token_type expires_in client_id client_secret api_key api_version private_key public_key key_id key_size
password_hash password_salt username user_id session_id request_id authorization authentication authenticate credential credentials
bearer basic header content_type application_json charset_utf8 config configuration environment production development staging
localhost example default timeout connection database host port max_length min_length secret_name secret_version sha1 sha256 sha512
md5 hmac aes128 aes256 rsa2048 rsa4096 base64 utf8 x509 oauth2 version1 version2 true false null none
"""

#: Ordinary text that strings without a digit are compressed with: it teaches how often words use each letter.
_PROSE = """
The committee published its annual report on Thursday, and most of the recommendations were accepted without further discussion.
Several members asked whether the new building would be finished before winter; nobody could give a definite answer. Meanwhile
the office keeps working as usual: visitors register at the entrance, questions go to the information desk, and documents that
arrive by post are copied, numbered and passed to the responsible department. Experience shows that simple arrangements last
longest. Configuration files, well-known settings and user-defined functions should be described where people look for them.
In den meisten Orten beginnt die Arbeit am Morgen, und viele Menschen fahren mit der Bahn. Les habitants de la ville attendent
une nouvelle gare depuis longtemps. La mayor parte de los viajeros compra sus billetes antes de salir de casa.
"""


def _size(packer: zstandard.ZstdCompressor, text: str) -> int:
    return len(packer.compress(text.encode("utf-8", "surrogatepass")))


def _candidates(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of every candidate, and whether it is plain: with a digit and without punctuation."""
    for chunk in _CHUNK.finditer(text):
        plain = [m.span() for m in _CANDIDATE.finditer(text, *chunk.span())]
        for start, end in plain:
            yield start, end, any(c.isdigit() for c in text[start:end])
        if not plain:
            end = chunk.start() + len(chunk[0].rstrip(".,;:!?)"))
            if end - chunk.start() >= 12 and any(c.isalpha() for c in chunk[0]):
                yield chunk.start(), end, False


def novel_spans(text: str, known: list[tuple[str, int, int]], packer: zstandard.ZstdCompressor) -> list[tuple[str, int, int]]:
    """Candidates near sensitive words that the text around them and the dictionary do not explain."""
    found, last = [], -_REACH - 1
    ordered = sorted((a, b) for _, a, b in known)
    starts, reach = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))
    for start, end, plain in _candidates(text):
        if start - last > _REACH and not _NEAR.search(text, max(0, start - _REACH), start):
            continue
        before_end = bisect_left(starts, end)
        if before_end and reach[before_end - 1] > start:
            last = end
            continue
        before, after = text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
        least = MIN_NOVELTY
        if not plain:
            before, least = _PROSE + before, MIN_LETTER_NOVELTY
        added = _size(packer, before + after + text[start:end]) - _size(packer, before + after)
        if added >= least * (end - start):
            found.append(("novel", start, end))
            last = end
    return found


def find_secrets(text: str, packer: zstandard.ZstdCompressor) -> list[tuple[str, int, int]]:
    """All spans of a text by start, then in the order of ``KINDS``."""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in _SENSITIVE):
        spans += novel_spans(text, spans, packer)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text_col: str = "text") -> Column:
    """Column ``array<struct<kind, start, end>>`` of all secrets in a text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    held: list[zstandard.ZstdCompressor] = []

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def of(texts: pa.Array) -> pa.Array:
        if not held:
            primed = zstandard.ZstdCompressionDict(_IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.append(zstandard.ZstdCompressor(level=3, dict_data=primed))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "", held[0])] for t in texts], kind)

    return of(F.col(text_col))
