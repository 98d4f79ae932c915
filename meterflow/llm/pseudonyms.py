"""Format-preserving pseudonyms for personal data in text.

Card, phone, account and identity numbers, IP and mail addresses, access keys and dates
are found by pattern, validated, and replaced by a keyed Feistel permutation within their
own format: a card number becomes another valid card number, a date another date. Equal
values become equal pseudonyms in every document, and no two values share one.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

# Every kind has a digit or an @ in it; only the surroundings of those are searched.
_NEAR = re.compile(r"[0-9@](?:[^0-9@]{0,30}[0-9@])*")
_SPACE = re.compile(r"\s")
_PATTERNS = {
    # At most 64 characters stand before the @ of a mail address; looking no further keeps long texts linear.
    "email": r"(?=[A-Za-z0-9._%+-]{1,64}+@)[A-Za-z0-9][A-Za-z0-9._%+-]*+(?<!\.)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*\.[A-Za-z]{2,}",
    "key": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64})(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?![A-Za-z0-9])",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
    "date": r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![\w/-]|\.[0-9])",
    "identity": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w.+-])[0-9]{4}(?:[ -]?[0-9]{2,6}){2}(?:[ -]?[0-9]{1,7})?(?![\w-])",
    "phone": r"(?<![\w.+])(?:\+[0-9]{1,3}(?:[ .()/-]{0,2}[0-9]){7,12}|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?!\w)",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))


class Permuter:
    """Keyed permutations of ranges of integers, by an alternating Feistel network."""

    def __init__(self, key: bytes) -> None:
        self.key = blake2b(key).digest()

    def _mix(self, tweak: str, turn: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{tweak}|{turn}|{half}".encode(), key=self.key).digest(), "big")

    def permute(self, value: int, size: int, tweak: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        """Another value below `size` for a valid one; on the valid ones a permutation.

        Results that are too large or not valid are permuted again until one is.
        """
        left_size = isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        while True:
            left, right = value % left_size, value // left_size
            for turn in range(0, ROUNDS, 2):
                left = (left + self._mix(tweak, turn, right)) % left_size
                right = (right + self._mix(tweak, turn + 1, left)) % right_size
            value = left + right * left_size
            if value < size and valid(value):
                return value

    def characters(self, text: str, tweak: str, alphabets: tuple[str, ...]) -> str:
        """Permute the characters that are in one of the alphabets, each within its own."""
        own = [next((a for a in alphabets if c in a), "") for c in text]
        value, size = 0, 1
        for c, a in zip(text, own, strict=True):
            if a:
                value, size = value * len(a) + a.index(c), size * len(a)
        if size == 1:
            return text
        # What the format keeps is part of the tweak, so each format has its own permutation.
        form = "".join(str(len(a)) if a else c for c, a in zip(text, own, strict=True))
        value, out = self.permute(value, size, f"{tweak}|{form}"), []
        for c, a in zip(reversed(text), reversed(own), strict=True):
            if a:
                value, at = divmod(value, len(a))
                c = a[at]
            out.append(c)
        return "".join(reversed(out))


def _luhn(number: str) -> int:
    """The digit that completes a card number."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(number))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _iban_rest(country: str, check: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + check)) % 97


def _refill(form: str, characters: str) -> str:
    """Put new letters and digits in the places of the old ones."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


def _day_first(text: str) -> bool:
    """Whether a date such as 25/12/2020 or 25.12.2020 has the day before the month."""
    return "." in text or int(text.split("/")[0]) > 12


def _other_date(found: str, permuter: Permuter) -> str | None:
    """Another day from 1900 to 2099 in the same notation; None if `found` is no such day."""
    mark = next(c for c in found if not c.isdigit())
    pattern = "%Y-%m-%d" if mark == "-" else f"%d{mark}%m{mark}%Y" if _day_first(found) else "%m/%d/%Y"
    try:
        day = dt.datetime.strptime(found, pattern).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day <= LAST_DAY - FIRST_DAY:
        return None
    # A day before the 13th, written first with slashes, would read as a month. So days after the
    # 12th are exchanged among themselves, whatever the notation, and a date has one pseudonym in all.
    late = lambda d: dt.date.fromordinal(d + FIRST_DAY).day > 12
    new = permuter.permute(day, LAST_DAY - FIRST_DAY + 1, f"date|{late(day)}", lambda d: late(d) == late(day))
    date = dt.date.fromordinal(new + FIRST_DAY)
    if mark != "-" and len(found) < 10:  # written without leading zeros
        return mark.join(map(str, (date.day, date.month, date.year) if pattern[1] == "d" else (date.month, date.day, date.year)))
    return date.strftime(pattern)


def pseudonym(kind: str, found: str, permuter: Permuter) -> str | None:
    """The pseudonym of a value found as `kind`; None if the value isn't valid."""
    plain = "".join(c for c in found if c.isalnum())
    if kind == "email":
        name, _, end = found.lower().rpartition(".")
        new = permuter.characters(name, kind, (ascii_lowercase, digits)) + "." + end
        return "".join(n.upper() if c.isupper() else n for c, n in zip(found, new, strict=True))
    if kind == "key":
        if found.startswith("AKIA"):
            return "AKIA" + permuter.characters(found[4:], kind, (digits + ascii_uppercase,))
        return permuter.characters(found, kind, (digits + "abcdef",)) if re.search("[0-9]", found) else None
    if kind == "iban":
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if not 11 <= len(account) <= 30 or _iban_rest(country, check, account) != 1:
            return None
        account = permuter.characters(account, country, (digits, ascii_uppercase))
        return _refill(found, f"{country}{98 - _iban_rest(country, '00', account):02}{account}")
    if kind == "ip":
        parts = [int(x) for x in found.split(".")]
        unicast = lambda value: 1 <= value >> 24 <= 223
        value = int.from_bytes(bytes(parts), "big") if max(parts) < 256 else 0
        return ".".join(map(str, permuter.permute(value, 1 << 32, kind, unicast).to_bytes(4, "big"))) if unicast(value) else None
    if kind == "date":
        return _other_date(found, permuter)
    if kind == "card":
        if not 13 <= len(plain) <= 19 or _luhn(plain[:-1]) != int(plain[-1]):
            return None
        body = plain[0] + permuter.characters(plain[1:-1], kind, (digits,))
        return _refill(found, f"{body}{_luhn(body)}")
    if kind == "identity":
        # No number has an area of 000, 666 or from 900, a group of 00 or a serial of 0000.
        issued = lambda n: n // 10**6 not in (0, 666) and n < 900_000_000 and n // 10**4 % 100 and n % 10**4
        return _refill(found, f"{permuter.permute(int(plain), 10**9, kind, issued):09}") if issued(int(plain)) else None
    # A phone number: its last ten digits, so that it is the same with and without the country.
    return _refill(found, plain[:-10] + permuter.characters(plain[-10:], kind, (digits,)))


def _parts_to_search(text: str) -> Iterator[tuple[int, int]]:
    """The parts around digits and @, widened to white space; none overlaps another."""
    start = end = 0
    for near in _NEAR.finditer(text):
        if near.end() <= end:
            continue
        if near.start() >= end:
            if end:
                yield start, end
            start = near.start()
            while start > end and not text[start - 1].isspace():
                start -= 1
        space = _SPACE.search(text, near.end())
        end = space.start() if space else len(text)
    if end:
        yield start, end


def hide_personal_data(text: str, permuter: Callable[[str, str], str | None]) -> tuple[str, Counter]:
    """The text with pseudonyms for all values found, and how many of each kind there were."""
    out, done, kinds = [], 0, Counter()
    for start, end in _parts_to_search(text):
        for match in _ANY.finditer(text, start, end):
            if new := permuter(match.lastgroup, match[0]):
                out += [text[done : match.start()], new]
                done = match.end()
                kinds[match.lastgroup] += 1
    return ("".join([*out, text[done:]]) if out else text), kinds


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in `text`; add `replaced`, a map from kind to count.

    The same `key` gives the same pseudonyms in every run; keep it secret, as it can undo
    them. A null text stays null; a text without personal data stays as it is, with an empty
    map. A column named `replaced` is replaced; all other columns and all rows are kept.
    """
    docs = docs.drop("replaced")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permuter = Permuter(key.encode())
        once = lru_cache(100_000)(lambda kind, found: pseudonym(kind, found, permuter))
        for batch in batches:
            found = [(t, {}) if t is None else hide_personal_data(t, once) for t in batch.column("text").to_pylist()]
            new = {
                "text": pa.array([t for t, _ in found], batch.column("text").type),
                "replaced": pa.array([list(k.items()) for _, k in found], pa.map_(pa.string(), pa.int32())),
            }
            yield pa.RecordBatch.from_arrays(
                [new[c] if c in new else batch.column(c) for c in (*names, "replaced")], names=[*names, "replaced"]
            )

    schema = docs.withColumn("replaced", F.create_map(F.lit(""), F.lit(0))).schema
    for field in schema.fields:
        field.nullable = True
    return docs.mapInArrow(run, schema)
