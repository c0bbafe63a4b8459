"""Text cleaning of names, accounts and identifiers, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorifics removed from debtor names, longest alternatives first so that the
# regular expression prefers them: SEÑORES, SEÑORA, SEÑOR(A), SEÑOR, SR/SRA, SR(A), SRA, SR.
HONORIFICS = ["SEÑORES", "SEÑORA", "SEÑOR(A)", "SEÑOR", "SR/SRA", "SR(A)", "SRA", "SR"]

# Characters removed from every printed name.
NAME_PUNCTUATION = ".#$/<>*"
# Characters the retail variant also removes (digits besides).
RETAIL_PUNCTUATION = "¡!?¿_-{}+"
# The mis-decoded form of Ñ found in delivered files.
MOJIBAKE_ENYE = "Ã‘"


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in "\\.^$|?*+()[]{}/" else ch for ch in text)


def _char_class(chars: str) -> str:
    return "[" + "".join("\\" + ch if ch in "\\[]^-" else ch for ch in chars) + "]"


def remove_honorifics(col: Column, plain_n: bool = False) -> Column:
    """Remove whole-word honorifics (optionally followed by '.') from upper-case text.

    ``plain_n`` is for text whose Ñ has been written as N.
    """
    words = [h.replace("Ñ", "N") if plain_n else h for h in HONORIFICS]
    edge = "[\\p{L}\\p{N}]"
    return F.regexp_replace(col, f"(?<!{edge})(?:{'|'.join(map(_escape, words))})\\.?(?!{edge})", "")


def clean_name(col: Column, strict: bool = False) -> Column:
    """The printed form of a debtor name.

    Upper-case; drop whole-word honorifics; drop ``. # $ / < > *``; collapse runs of
    spaces; trim. ``strict`` (the retail variant) first maps Ñ and its mis-decoded
    form to N, in honorifics too, and also drops digits and ``¡ ! ? ¿ _ - { } +``.
    Honorifics are removed again after the punctuation, so that the result is a fixed
    point (cleaning a clean name changes nothing). NULL stays NULL.
    """
    s = F.upper(col)
    if strict:
        s = F.replace(F.replace(s, F.lit(MOJIBAKE_ENYE), F.lit("N")), F.lit("Ñ"), F.lit("N"))
    s = remove_honorifics(s, strict)
    removed = _char_class(NAME_PUNCTUATION)
    if strict:
        removed = removed[:-1] + _char_class(RETAIL_PUNCTUATION)[1:-1] + "0-9]"
    s = F.regexp_replace(s, removed, "")
    s = remove_honorifics(s, strict)
    s = F.regexp_replace(s, " +", " ")
    return F.trim(s)


def clean_account(col: Column, chars: str = "-", suffix: str = "") -> Column:
    """Account number without ``chars`` (``-`` for campaigns, ``.-`` for the feed)."""
    out = F.translate(col, chars, "")
    if suffix:
        out = F.concat(out, F.lit(suffix))
    return out


def strip_letters(col: Column, upper_first: bool = False) -> Column:
    """Remove ``A``-``Z`` and ``*`` (line validation's identifier cleanup)."""
    s = F.upper(col) if upper_first else col
    return F.regexp_replace(s, "[A-Z*]", "")

