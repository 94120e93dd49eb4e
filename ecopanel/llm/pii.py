"""Format-preserving pseudonyms for personal data in texts.

A value found by its pattern and, where its kind has one, its check rule is replaced by a
keyed permutation of all values of the same format.  Equal values therefore get equal
pseudonyms in every document, different values different ones, and only the key's holder
can undo the mapping.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from ecopanel.session import ship_package

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# The named groups inside (point, gap, dash) repeat a separator; the outermost group closes last and
# names the kind.  A plus sign before a decimal number opens no phone number, unless as many
# digits follow the point as in numbers written +44.2071234567.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*"
    r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ASIA)[A-Z0-9]{16}"
    r"|(?:sk|pk|ghp|gho|xoxb|xoxp)[-_][A-Za-z0-9_-]{16,})(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    r"(?![A-Za-z0-9])",
    "date": r"(?<![\d./-])(?:(?:19|20)\d\d(?P<point>[./-])\d{1,2}(?P=point)\d{1,2}"
    r"|\d{1,2}[./-]\d{1,2}[./-](?:19|20)\d\d)"
    r"(?![\d/-]|\.\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?P<gap>[ -])"
    r"(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{6}(?P=gap)\d{4,5}))(?!\d|\.\d)",
    "phone": r"\+(?!(?:[17]\.\d{1,9}|\d+\.\d{1,6})(?!\d|[.-]\d| \d{2,5}[ -]\d\d))"
    r"\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)"
    r"|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![\d.-])(?:(?:1[ .-])?\d{3}(?P<dash>[ .-])\d{3}(?P=dash)\d{4}"
    r"|0\d{2,3} \d{3,4} \d{4}|0\d{4} \d{6}|0\d(?: \d\d){4})(?![\d-]|\.\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
TELLING = re.compile(r"[0-9@]")
OTHER_DIGIT = re.compile(r"[^\D0-9]")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 .. size-1: a balanced Feistel network over the next even
    number of bits, walked until the result falls inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            message = f"{tweak}/{size}/{turn}/".encode() + right.to_bytes(width, "big")
            mixed = hashlib.shake_256(hmac.digest(key, message, "sha256")).digest(width)
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, tweak: str, alphabet: str = "") -> str:
    """Permute the letters and digits of ``text`` as one number, each within its class or all
    within one ``alphabet``."""
    sets = [alphabet or next((s for s in (DIGITS, LOWER, UPPER) if c in s), c) for c in text]
    value = 0
    size = 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = permute(value, size, key, tweak)
    out = []
    for s in reversed(sets):
        value, at = divmod(value, len(s))
        out.append(s[at])
    return "".join(reversed(out))


def luhn_digit(payload: str) -> str:
    """The check digit that makes ``payload`` plus it a valid card number."""
    total = sum(
        sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d)
        for i, d in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _fill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced, in order, by ``characters``."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in shape)


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


def _date(value: str, key: bytes) -> str | None:
    """Another date, written alike: a one-digit day or month stays one, and a month-first date
    can't be read day first."""
    parts = re.split(r"[./-]", value)
    for order in ("ymd",) if len(parts[0]) == 4 else ("dmy", "mdy"):
        part = dict(zip(order, parts))
        try:
            new = date(int(part["y"]), int(part["m"]), int(part["d"]))
        except ValueError:
            continue
        # Walking the permutation until a date fits keeps it one to one among those that do.
        while True:
            day = permute(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
            new = date.fromordinal(FIRST_DAY + day)
            text = {"y": str(new.year)}
            text |= {c: f"{n:0{len(part[c])}d}" for c, n in (("m", new.month), ("d", new.day))}
            fits = all(len(text[c]) == len(part[c]) for c in order)
            if fits and (order != "mdy" or new.day > 12):
                return _fill(value, "".join(text[c] for c in order))
    return None


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The replacement of a value, or null where its check rule says it is not of that kind."""
    solid = "".join(c for c in value if c.isalnum())
    if kind == "date":
        return _date(value, key)
    if kind == "ip":
        octets = [int(p) for p in value.split(".")]
        if max(octets) > 255:
            return None
        moved = permute(int.from_bytes(bytes(octets), "big"), 2**32, key, kind)
        return ".".join(map(str, moved.to_bytes(4, "big")))
    if kind == "card":
        if luhn_digit(solid[:-1]) != solid[-1]:
            return None
        payload = permute_text(solid[:-1], key, kind)
        return _fill(value, payload + luhn_digit(payload))
    if kind == "secret" and HEXADECIMAL.fullmatch(value) and not value.isdigit():
        # Values with a letter stay such values, so capitals and small letters can't meet.
        alphabet = DIGITS + (UPPER if value.isupper() else LOWER)[:6]
        new = permute_text(value, key, kind, alphabet)
        while new.isdigit():
            new = permute_text(new, key, kind, alphabet)
        return new
    if kind == "iban":
        if _iban_check(solid[:2], solid[4:]) != solid[2:4]:
            return None
        account = permute_text(solid[4:], key, kind)
        return _fill(value, solid[:2] + _iban_check(solid[:2], account) + account)
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+(1|7|\d{2})", value)
        if country is None:
            return None
        return _fill(value, country[1] + permute_text(solid[len(country[1]) :], key, kind))
    if kind == "email":
        name, ending = value.rsplit(".", 1)
        return f"{_fill(name, permute_text(''.join(c for c in name if c.isalnum()), key, kind))}.{ending}"
    return _fill(value, permute_text(solid, key, kind))


def _in_script(new: str, old: str) -> str:
    """``new`` with its digits in the script of the first other digit of ``old``, if any."""
    other = OTHER_DIGIT.search(old)
    if not other:
        return new
    zero = ord(other[0]) - unicodedata.decimal(other[0])
    return re.sub("[0-9]", lambda c: chr(zero + int(c[0])), new)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and (kind, start, end) of each in the new text.

    Every kind holds a digit or an at sign, so patterns are only tried from the start of
    the blank-separated word around one.  Digits of all scripts count, and stay in theirs.
    """
    written, text = text, OTHER_DIGIT.sub(lambda c: str(unicodedata.decimal(c[0])), text)
    out, spans, done, size, tried = [], [], 0, 0, 0
    while spot := TELLING.search(text, tried):
        start = spot.start()
        while start > tried and not text[start - 1].isspace():
            start -= 1
        for at in range(start, spot.start() + 1):
            found = ANY.match(text, at)
            new = found and pseudonym(found.lastgroup, found[0], key)
            if new is not None:
                break
        else:
            tried = spot.start() + 1
            continue
        if text is not written:
            new = _in_script(new, written[at : found.end()])
        out += [written[done:at], new]
        size += at - done
        spans.append((found.lastgroup, size, size + len(new)))
        size += len(new)
        done = tried = found.end()
    return "".join([*out, written[done:]]), spans


def replace_personal_data(docs: DataFrame, key: bytes, found_column: str = "pii") -> DataFrame:
    """``docs`` with the text column pseudonymised, and a column (``found_column``) listing the
    kind, start and end (in characters of the new text) of every pseudonym.

    Kinds are e-mail and IP addresses, phone, card and national id numbers, IBANs, dates and
    access keys.  Numbers with a check rule stay valid, and those that break it are left
    alone; dates stay dates.  Texts
    without personal data are unchanged, null stays null with an empty list, and all other
    columns are passed through; an input column with the name of the list is replaced.
    """
    ship_package(docs.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, found = [], []
            for text in batch.column(at).to_pylist():
                new, where = (None, []) if text is None else pseudonymise(text, key)
                texts.append(new)
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in where])
            columns = batch.columns
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, spans)], names=[*batch.schema.names, found_column]
            )

    docs = docs.drop(found_column)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(
        replace, f"{fields}, `{found_column}` array<struct<kind: string, start: int, end: int>>"
    )
