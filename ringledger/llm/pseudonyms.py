"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Every value found is validated (check digits, calendar, number ranges), mapped to its index among the
values of its format, moved by a keyed permutation of that range, and written back in the layout it had.
The permutation is a Feistel network with cycle walking: different values stay different, and equal
values get equal pseudonyms in every document, so records remain linked without naming anyone. Whoever
holds the key can reverse it.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.words import text_slices

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal()


class Permutation:
    """A keyed permutation of the integers below ``size``."""

    def __init__(self, key: bytes, kind: str, size: int):
        self.size = size
        self.half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        self.mask = (1 << self.half) - 1
        self.key = blake2b(f"{kind}:{size}".encode(), key=key[:64]).digest()

    def _round(self, i: int, value: int) -> int:
        width = self.half // 8 + 1
        digest = b""
        while len(digest) < width:
            digest += blake2b(value.to_bytes(width, "little") + bytes([i, len(digest) & 255]), key=self.key).digest()
        return int.from_bytes(digest[:width], "little") & self.mask

    def __call__(self, value: int, back: bool = False) -> int:
        while True:  # cycle walking: step on until the result is in range again
            left, right = value >> self.half, value & self.mask
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                left, right = (right ^ self._round(i, left), left) if back else (right, left ^ self._round(i, right))
            value = left << self.half | right
            if value < self.size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that payment card numbers end with."""
    doubled = [int(c) * (2 if i % 2 == 0 else 1) for i, c in enumerate(reversed(digits))]
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def iban_digits(country: str, account: str) -> str:
    """The check digits of an international bank account number."""
    number = int("".join(str(int(c, 36)) for c in account + country + "00"))
    return f"{98 - number % 97:02d}"


def _refill(layout: str, characters: str) -> str:
    """Put new letters and digits where the layout has letters and digits."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in layout)


def _permute_characters(value: str, permute) -> str:
    """Permute a string among those with letters (of either case) and digits in the same places."""
    index, size = 0, 1
    for c in value:
        base, first = (10, "0") if c.isdigit() else (26, "a" if c.islower() else "A")
        index, size = index * base + ord(c) - ord(first), size * base
    index, out = permute(size, index), []
    for c in reversed(value):
        base, first = (10, "0") if c.isdigit() else (26, "a" if c.islower() else "A")
        index, n = divmod(index, base)
        out.append(chr(ord(first) + n))
    return "".join(reversed(out))


def _card(text: str, permute) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _permute_characters(digits[:-1], permute)
    return _refill(text, body + luhn_digit(body))


def _iban(text: str, permute) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_digits(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = _permute_characters(plain[4:], permute)
    return _refill(text, plain[:2] + iban_digits(plain[:2], account) + account)


def _address(text: str, permute) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    n = permute(1 << 32, int.from_bytes(bytes(parts)))
    return ".".join(map(str, n.to_bytes(4)))


def _phone(text: str, permute) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 7 <= len(digits) <= 15:
        return None
    code = 1 if text.startswith("+") else 0  # the first digit names the region
    return _refill(text, digits[:code] + _permute_characters(digits[code:], permute))


def _social(text: str, permute) -> str | None:
    area, group, serial = text.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    areas = [a for a in range(1, 900) if a != 666]
    n = permute(898 * 99 * 9999, (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1)
    return f"{areas[n // (99 * 9999)]:03d}-{n // 9999 % 99 + 1:02d}-{n % 9999 + 1:04d}"


def _date(text: str, permute) -> str | None:
    for layout in ("%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%d-%m-%Y"):
        try:
            day = dt.datetime.strptime(text, layout).date()
        except ValueError:
            continue
        if FIRST_DAY <= day.toordinal() < LAST_DAY and day.strftime(layout) == text:
            n = permute(LAST_DAY - FIRST_DAY, day.toordinal() - FIRST_DAY)
            return dt.date.fromordinal(FIRST_DAY + n).strftime(layout)
    return None


def _email(text: str, permute) -> str | None:
    name, _, domain = text.rpartition("@")
    plain = "".join(c for c in name if c.isalnum())
    if not plain:
        return None
    return f"{_refill(name, _permute_characters(plain, permute))}@{domain}"


#: Kinds in the order in which they are tried at a place, with their patterns.
KINDS = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}(?![A-Za-z])", _email),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _iban),
    "social_security": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _social),
    "date": (r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\1[0-9]{4})(?![0-9])", _date),
    "address": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _address),
    "card": (r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])", _card),
    "phone": (r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9A-Za-z])"
              r"|(?<![0-9A-Za-z])\+[0-9]{7,15}(?![0-9A-Za-z])", _phone),
}
_PATTERNS = {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}
_DIGIT = re.compile(r"[0-9]")
#: The characters before an @ that belong to the address.
_NAME = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}$")


class Pseudonymizer:
    """Finds and replaces values; remembers the permutation of each format."""

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("a key is needed")
        self.key, self.permutations = key, {}

    def _permute(self, kind: str, back: bool, size: int, value: int) -> int:
        if (kind, size) not in self.permutations:
            self.permutations[kind, size] = Permutation(self.key, kind, size)
        return self.permutations[kind, size](value, back)

    def replace(self, text: str, back: bool = False, given: list[tuple[str, int, int]] | None = None,
                ) -> tuple[str, list[tuple[str, int, int]]]:
        """The text with pseudonyms, and what was replaced: kind and span, which the pseudonym keeps.

        ``given`` names the values instead of a search. To reverse a replacement for certain, give what it
        returned: beside other numbers a pseudonym may be read differently than the value was.
        """
        taken: list[tuple[int, int, str, str]] = []

        def put(kind: str, start: int, end: int) -> bool:
            if any(a < end and start < b for a, b, _, _ in taken):
                return False
            new = KINDS[kind][1](text[start:end], partial(self._permute, kind, back))
            if new is not None:
                taken.append((start, end, kind, new))
            return new is not None

        for value in given or ():
            put(*value)
        has_digit = _DIGIT.search(text)
        for kind, pattern in _PATTERNS.items() if given is None else ():
            if not ("@" in text if kind == "email" else has_digit):
                continue
            for start, end in _places(kind, pattern, text):
                if not put(kind, start, end):
                    for a, b in _inside(pattern, text, start, end):
                        put(kind, a, b)
        taken.sort()
        parts, spans, at, shift = [], [], 0, 0
        for start, end, kind, new in taken:
            parts += [text[at:start], new]
            spans.append((kind, start + shift, start + shift + len(new)))
            at, shift = end, shift + len(new) - (end - start)
        return "".join([*parts, text[at:]]), spans


def _places(kind: str, pattern: re.Pattern, text: str):
    """Spans of a pattern. Addresses are looked for around each @ only, as few words hold one."""
    if kind != "email":
        yield from (m.span() for m in pattern.finditer(text))
        return
    at = text.find("@")
    while at >= 0:
        name = _NAME.search(text, max(0, at - 65), at)
        if name and (m := pattern.match(text, name.start())):
            yield m.span()
        at = text.find("@", at + 1)


def _inside(pattern: re.Pattern, text: str, start: int, end: int) -> list[tuple[int, int]]:
    """All matches that start within a span, the longest first: a value may stand beside another number or word."""
    found = []
    for a in range(start, end):
        if m := pattern.match(text, a):
            found.append(m.span())
            found += [(a, b) for b in range(m.end() - 1, a, -1) if not text[b].isalnum() and pattern.fullmatch(text, a, b)]
    return sorted(found, key=lambda span: (span[0] - span[1], span))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _replace(batches, key: bytes, back: bool, columns: list[str], text_column: str):
    work = Pseudonymizer(key)
    for batch in text_slices(batches, text_column):
        given = batch.column("_given").to_pylist() if "_given" in batch.schema.names else [None] * batch.num_rows
        given = [g if g is None else [(s["kind"], s["start"], s["end"]) for s in g] for g in given]
        done = [(None, []) if t is None else work.replace(t, back, g)
                for t, g in zip(batch.column(text_column).to_pylist(), given, strict=True)]
        texts = pa.array([t for t, _ in done], pa.string())
        spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for _, s in done], _SPANS)
        yield pa.RecordBatch.from_arrays([*(texts if c == text_column else batch.column(c) for c in columns), spans],
                                         [*columns, "pseudonyms"])


def pseudonymize(docs: DataFrame, key: bytes, text_column: str = "text", back: bool = False) -> DataFrame:
    """Replace personal values in a text column and add ``pseudonyms``, an array of their kinds and new spans.

    Kinds: e-mail addresses (the name; the domain stays), bank account numbers, social security numbers, dates,
    IP addresses, payment card numbers and phone numbers. Numbers that fail their checks stay as they are. Spans count characters, end
    exclusive. ``back`` reverses a replacement made with the same key, at the spans in ``pseudonyms`` if ``docs``
    has that column. Null texts stay null with an empty
    array; other columns stay as they are, but one called pseudonyms is replaced.
    """
    columns = [c for c in docs.columns if c != "pseudonyms"]
    schema = ", ".join(f"`{n}` {t}" for n, t in docs.select(*columns).dtypes)
    given = [F.col("pseudonyms").alias("_given")] if back and "pseudonyms" in docs.columns else []
    return docs.select(*[F.col(f"`{c}`") for c in columns], *given).mapInArrow(
        partial(_replace, key=key, back=back, columns=columns, text_column=text_column),
        f"{schema}, pseudonyms array<struct<kind string, start long, end long>>")
