"""Format-preserving pseudonyms for personal data in texts.

A value is read as a number in the mixed radix of its characters and sent through a keyed
Feistel network, a permutation of all values of that format. Where only some are valid, such as
card numbers with a right check digit, the network is applied again until it reaches a valid
one, which is a permutation of the valid values. So each value has one pseudonym of the same
format under a key, different values keep different ones, and equal values stay linked across
documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt, prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import free_name

ROUNDS = 8
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 365 * 200


def _secret(least: int) -> str:
    """A value of at least ``least`` characters: in quotes up to the closing one, else up to
    white space or a quote that closes what is around it."""
    return (r"(?:\"(?:[^\"\\\n]|\\.){N,}(?=\")|'(?:[^'\\\n]|\\.){N,}(?=')|[\"']?(?:[^\s\"']|[\"'](?![\s,;:)\]}>]|$)){N,})"
            .replace("N,", f"{least},"))


#: How phone numbers without a country code or brackets are grouped: by 3, 3 and 4 digits, with a leading
#: zero, as Chinese mobiles, or by 2, 4 and 4 digits.
NATIONAL = (r"\d{3}[ .-]\d{3}[ .-]?\d{4}|0\d{1,3}[ .-]\d{3,4}[ .-]?\d{4}"
            r"|(?:1[3-9]\d|\d\d)(?:-\d{4}-|\.\d{4}\.| \d{4} )\d{4}")

#: What is looked for, by kind. Every pattern starts where no word or number is under way.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]{1,64}@[\w-]+(?:\.[\w-]+)+",
    # Shorter ones stand on the line of their label; prose has "secret:" and "token:" too, so there they mix letters and digits.
    "secret": r"(?i:\b(?:password|passwd|secret|token|api[_-]?key)\b\s{0,3}[=:]\s{0,3})" + _secret(8)
              + r"|(?i:\b(?:password|passwd|api[_-]?key)\b[ \t]{0,3}[=:][ \t]{0,3})(?=[\"']?[^\s\"']{0,6}[A-Za-z0-9])" + _secret(1)
              + r"|(?i:\b(?:secret|token)\b[ \t]{0,3}[=:][ \t]{0,3})(?=[\"']?[^\s\"']{0,6}\d)(?=[\"']?[^\s\"']{0,6}[A-Za-z])" + _secret(1),
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})(?![\w/-]|\.\d)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "card": r"(?<!\w)(?<!\D-)\d(?:[ -]?\d){12,18}(?!\w|-[^\W\d])",
    # Three groups of four digits with a fourth beside them are no phone.
    "phone": r"(?<![\w(+])(?!(?:\d{4}[ -]){3}\d{4}(?!\d))(?!(?<=\d{4}[ -])(?:\d{4}[ -]){2}\d{4}(?!\d))"
             # A year in brackets is no area code.
             r"(?:(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\((?!(?:19|20)\d\d\))\d{2,4}\))[ .-]\d{3,4}[ .-]?\d{4}|" + NATIONAL
             + r")(?![\w-])|(?<!\w)\+\d{8,15}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
}
#: Longer secrets are permuted in pieces of so many characters, which the network mixes in full.
PIECE = 64
#: Longer values are not remembered.
REMEMBERED = 512
#: How the numbers of card issuers start.
ISSUED = re.compile(r"4|5|6|3[04-9]|2[2-7]")
#: A text without any of these holds none of the above.
SIGNS = re.compile(r"[\d@]|(?i:password|passwd|secret|token|key)")


def permuted(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """The image of ``value`` under a keyed permutation of the valid numbers below ``size``."""
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for step in range(ROUNDS):
            mixed = blake2b(b"%d:%d:%d" % (size, step, right), key=key, digest_size=32).digest()
            left, right = right, (left + int.from_bytes(mixed)) % side
        value = left * side + right
        if value < size and valid(value):
            return value


def _spelled(text: str, key: bytes, valid: Callable[[str], bool] = lambda _: True) -> str:
    """``text`` with its digits and plain letters permuted, each within its class."""
    places = [(k, letters) for k, c in enumerate(text) for letters in CLASSES if c in letters]
    size = prod(len(letters) for _, letters in places)

    def spell(number: int) -> str:
        out = list(text)
        for k, letters in reversed(places):
            number, digit = divmod(number, len(letters))
            out[k] = letters[digit]
        return "".join(out)

    number = 0
    for k, letters in places:
        number = number * len(letters) + letters.index(text[k])
    return spell(permuted(number, size, key, lambda n: valid(spell(n)))) if size > 1 else text


def _spelled_in_pieces(text: str, key: bytes) -> str:
    """``text`` spelled anew piece by piece, each under a key that depends on all before it."""
    out = []
    for k in range(0, len(text), PIECE):
        piece = text[k:k + PIECE]
        out.append(_spelled(piece, key))
        key = blake2b(piece.encode(), key=key).digest()
    return "".join(out)


def luhn(text: str) -> bool:
    """Whether the digits of ``text`` end in the right check digit of a card number."""
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def iban(text: str) -> bool:
    """Whether ``text`` is an account number with a right check number."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _day(text: str) -> tuple[date, str] | None:
    """The day that ``text`` names and how it is written: day first where that can be."""
    mark = text[2] if text[2] in "/." else "-"
    for form in ["%Y-%m-%d"] if mark == "-" else [f"%d{mark}%m{mark}%Y", f"%m{mark}%d{mark}%Y"]:
        parts = dict(zip(form[1::3], map(int, text.split(mark))))
        try:
            day = date(parts["Y"], parts["m"], parts["d"])
        except ValueError:
            continue
        return (day, form) if 0 <= day.toordinal() - FIRST_DAY < DAYS else None
    return None


def _octets(text: str) -> bool:
    return all(int(x) < 256 for x in text.split("."))


def _national(text: str) -> bool:
    digits = [c for c in text if c.isdigit()]
    return digits[0] not in "01"


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """What stands for ``value``, or None if it is not a valid value of its kind.

    Country codes, a card's first digit, an IBAN's country and a mail domain stay.
    """
    if kind == "email":
        name, domain = value.split("@")
        return f"{_spelled(name, key)}@{domain}"
    if kind == "secret":
        named = re.match(r"\w+(?:-\w+)?\s*[=:]\s*[\"']?", value).end()
        return value[:named] + _spelled_in_pieces(value[named:], key)
    if kind == "iban":
        return value[:2] + _spelled(value[2:], key, lambda x: iban(value[:2] + x)) if iban(value) else None
    if kind == "date":
        known = _day(value)
        if known is None:
            return None
        day, form = known
        # Dates that can only be read month first stay so, or two dates could get one pseudonym.
        valid = (lambda n: date.fromordinal(FIRST_DAY + n).day > 12) if form.startswith("%m") else lambda _: True
        return date.fromordinal(FIRST_DAY + permuted(day.toordinal() - FIRST_DAY, DAYS, key, valid)).strftime(form)
    if kind == "ip":
        if not _octets(value):
            return None
        number = permuted(int.from_bytes(bytes(map(int, value.split(".")))), 2**32, key)
        return ".".join(map(str, number.to_bytes(4)))
    if kind == "card":
        valid = sum(c.isdigit() for c in value) >= 13 and luhn(value)
        return value[0] + _spelled(value[1:], key, lambda x: luhn(value[0] + x)) if valid else None
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=[ .(-])[ .-]?|\+\d|", value).end()
        rest = value[code:]
        return value[:code] + _spelled(rest, key, _national if _national(rest) else lambda _: True)
    return _spelled(value, key)


def _readings(kind: str, match: re.Match) -> Iterator[str]:
    """The match and, for numbers written in groups, what is left as its last groups go.

    Other numbers may stand right behind a card or account number, or before it. A part of such
    a row of digits is read as a card only if it starts like one, since every tenth number has a
    right check digit.
    """
    value, start = match[0], match.start()
    inside = kind == "card" and re.fullmatch(r"\d[ -]", match.string[max(start - 2, 0):start])
    if not inside or ISSUED.match(value):
        yield value
    if kind == "iban" or kind == "card" and ISSUED.match(value):
        for gap in reversed(list(re.finditer("[ -]", value))):
            yield value[:gap.start()]


def replacer(key: bytes) -> Callable[[str | None], tuple[str | None, int]]:
    """A function that returns a text with pseudonyms, and their number."""
    kinds = {kind: re.compile(p) for kind, p in PATTERNS.items()}
    pattern = re.compile("|".join(f"(?:{p})" for p in PATTERNS.values()))
    without_mail = re.compile("|".join(f"(?:{p})" for kind, p in PATTERNS.items() if kind != "email"))
    remembered = lru_cache(1 << 16)(lambda kind, value: pseudonym(kind, value, key))

    def known(kind: str, value: str) -> str | None:
        return remembered(kind, value) if len(value) <= REMEMBERED else pseudonym(kind, value, key)

    def cut_card(text: str, start: int, value: str) -> bool:
        """Whether a card number starts inside ``value`` and ends behind it."""
        starts = [start + gap.end() for gap in re.finditer("[ -]", value)]
        cards = [(k, match) for k in starts if (match := kinds["card"].match(text, k))]
        return any(k + len(x) > start + len(value) and known("card", x) for k, match in cards for x in _readings("card", match))

    def read(text: str, start: int) -> tuple[int, str] | None:
        """The end and the pseudonym of the first valid value that starts at ``start``."""
        for kind, form in kinds.items():
            if match := form.match(text, start):
                for value in _readings(kind, match):
                    new = known(kind, value)
                    if new is not None and not (kind in ("card", "phone") and cut_card(text, start, value)):
                        return start + len(value), new
        return None

    def replace(text: str | None) -> tuple[str | None, int]:
        if not text or not SIGNS.search(text):
            return text, 0
        search = (pattern if "@" in text else without_mail).search
        parts, done, at = [], 0, 0
        while match := search(text, at):
            at = match.start() + 1
            if value := read(text, match.start()):
                parts += text[done:match.start()], value[1]
                done = at = value[0]
        return "".join([*parts, text[done:]]), len(parts) // 2

    return replace


def pseudonymise(docs: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced by pseudonyms under ``key``.

    Mail names, secrets after their label, card and account numbers, dates, IP addresses,
    phone numbers and social-security numbers are replaced if they are valid; all other text
    stays as it is, NULL and empty texts too. With ``count``, a column of that name holds the
    number of values replaced. Repeated rows stay equal.
    """
    @F.pandas_udf("text string, found int")
    def changed(texts: pd.Series) -> pd.DataFrame:
        replace = replacer(key)
        return pd.DataFrame([replace(t) for t in texts], columns=["text", "found"])

    new = free_name(docs, "new")
    rows = docs.withColumn(new, changed(docs["text"]))
    return rows.select(*[F.col(f"{new}.text").alias("text") if c == "text" else rows[c] for c in docs.columns],
                       *([F.col(f"{new}.found").alias(count)] if count else []))
