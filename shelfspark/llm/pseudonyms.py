"""Pseudonyms for personal data that keep the format and link equal values.

E-mail and IP addresses, payment cards, bank accounts, telephone and social
security numbers and dates are found, validated, and each replaced by another
value of the same format. The replacement is a keyed Feistel permutation of all
values of that format: different values never meet, the same value gets the
same pseudonym in every document however it is punctuated, and only the holder
of the key can tell which.
"""

from __future__ import annotations

import datetime as dt
import re
from hashlib import blake2b
from math import isqrt, prod

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Forms of values. At each place they are tried in this order until one is valid.
_FORMS = (
    # At most 64 signs stand before the @, which also bounds the search in long runs of letters.
    ("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"),
    ("date", r"(?<![\w/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\w/-])"),
    ("ssn", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
    ("iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    ("phone", r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)"),
    ("phone", r"\+(?=\d{10}|\d{1,4}[ (-]|\d{1,3}\.\d{1,4}\.)\d(?:[ .()-]{0,2}\d){7,14}(?!\w)"),
    # Cards as they are usually written may have other digits beside them; in any other writing they stand alone
    # and don't end like a telephone number.
    ("card", r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"),
    ("card", r"(?<!\w)\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}(?!\w)"),
    ("card", r"(?<![\w-])(?<!\d )(?!\d+[ -]\d{3}[ -]\d{3}[ -]?\d{4}(?!\w))\d(?:[ -]?\d){12,18}(?![\w-])(?! \d)"),
)
_PATTERNS = [(kind, re.compile(pattern)) for kind, pattern in _FORMS]
_FIND = re.compile("|".join(pattern for _, pattern in _FORMS))
_COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_DIGIT = re.compile(r"[0-9]")
_ROUNDS = 10
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal() - dt.date(1900, 1, 1).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``, by a permutation that ``key`` and ``kind`` choose.

    A Feistel network on two halves; results beyond ``size`` are permuted again.
    """
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for i in range(_ROUNDS):
            half = right if i % 2 == 0 else left
            mixed = int.from_bytes(blake2b(f"{kind}:{size}:{i}:{half}".encode(), key=key, digest_size=32).digest())
            if i % 2 == 0:
                left = (left + mixed) % left_size
            else:
                right = (right + mixed) % right_size
        value = left * right_size + right
        if value < size:
            return value


def _permuted_signs(text: str, key: bytes, kind: str) -> str:
    """Letters stay letters and digits stay digits; other signs stay as they are."""
    signs = [c for c in text if c.isalnum()]
    bases = [10 if c.isdigit() else 26 for c in signs]
    value = 0
    for c, base in zip(signs, bases):
        value = value * base + (int(c) if base == 10 else ord(c.lower()) - 97)
    shape = "".join("9" if b == 10 else "a" for b in bases)
    value, out = permute(value, prod(bases), key, f"{kind}:{shape}"), []
    for base in reversed(bases):
        value, own = divmod(value, base)
        out.append(str(own) if base == 10 else chr(97 + own))
    return "".join(out.pop() if c.isalnum() else c for c in text)


def _with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced one by one."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _luhn(digits: str) -> int:
    """The sum that is a multiple of 10 in a valid card number."""
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))


def _iban_rest(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The value's replacement, or None if it is not valid."""
    digits = "".join(c for c in text if c.isdigit())
    if kind == "email":
        name, _, ending = text.rpartition(".")
        return f"{_permuted_signs(name, key, kind)}.{ending}"
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, kind).to_bytes(4)))
    if kind == "date":
        if "-" in text:
            form = "%Y-%m-%d"
        else:  # the month is first only where it can't be second
            form = "%d/%m/%Y" if int(text[3:5]) <= 12 else "%m/%d/%Y"
        try:
            date = dt.datetime.strptime(text, form).date()
        except ValueError:
            return None
        day = date.toordinal() - _FIRST_DAY
        if not 0 <= day < _DAYS:
            return None
        # Days after the 12th stay so: the new date is read in the same order, and no other date becomes it.
        while True:
            day = permute(day, _DAYS, key, kind)
            new = dt.date.fromordinal(_FIRST_DAY + day)
            if (new.day > 12) == (date.day > 12):
                return new.strftime(form)
    if kind == "ssn":
        if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000":
            return None
        return _with_digits(text, f"{permute(int(digits), 10**9, key, kind):09d}")
    if kind == "iban":
        plain = text.replace(" ", "")
        if _iban_rest(plain) != 1:
            return None
        account = _permuted_signs(plain[4:], key, kind).upper()
        check = 98 - _iban_rest(f"{plain[:2]}00{account}")
        new = iter(f"{plain[:2]}{check:02d}{account}")
        return "".join(c if c == " " else next(new) for c in text)
    if kind == "card":
        if _luhn(digits) % 10:
            return None
        n = len(digits) - 2  # the first digit names the card's network, the last one checks the others
        new = f"{digits[0]}{permute(int(digits[1:-1]), 10**n, key, kind):0{n}d}"
        return _with_digits(text, f"{new}{-_luhn(new + '0') % 10}")
    # A telephone number without its country code.
    n = len(digits) - (_COUNTRY_CODE.match(digits).end() if text[0] == "+" else 0)
    return _with_digits(text, f"{digits[:-n]}{permute(int(digits[-n:]), 10**n, key, kind):0{n}d}")


def _value_at(text: str, start: int, key: bytes) -> tuple[str, int, str] | None:
    """Kind, end and pseudonym of the valid value that starts at ``start``, if there is one."""
    for kind, pattern in _PATTERNS:
        found = pattern.match(text, start)
        while found:
            new = pseudonym(kind, found[0], key)
            if new is not None:
                return kind, found.end(), new
            # A bank account may have taken in the words after it.
            end = text.rfind(" ", start, found.end()) if kind == "iban" else -1
            found = pattern.fullmatch(text, start, end) if end > 0 else None
    return None


def replace(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and each one's kind, start and end (code points) there."""
    if "@" not in text and not _DIGIT.search(text):
        return text, []
    out, spans, done, length, at = [], [], 0, 0, 0
    while found := _FIND.search(text, at):
        start = found.start()
        value = _value_at(text, start, key)
        if value is None:
            at = start + 1
            continue
        kind, at, new = value
        out += text[done:start], new
        length += start - done
        spans.append((kind, length, length + len(new)))
        length, done = length + len(new), at
    return "".join(out) + text[done:], spans


def pseudonymize(text: Column, key: bytes) -> Column:
    """A struct of ``text`` with pseudonyms and their ``spans``.

    A null text stays null without spans, and a text without personal data stays
    as it is. Values that fail their check (a card's digits, a calendar date)
    are not personal data.
    """
    @F.pandas_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [(None, []) if t is None else replace(t, key) for t in texts]
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in x[1]] for x in found]
        return pd.DataFrame({"text": pd.Series([x[0] for x in found], dtype=object), "spans": pd.Series(spans, dtype=object)})

    return run(text)
