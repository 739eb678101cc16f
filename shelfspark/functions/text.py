"""String expressions shared by the catalogue jobs.

Everything here returns a native Spark ``Column`` so it stays inside whole-stage
codegen; nothing calls back into Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes every character for which str.isspace() is true:
# Unicode White_Space plus the four ASCII information separators 0x1C-0x1F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's ``str.strip``."""
    return F.regexp_replace(col(c), _STRIP_RE, "")


def trim_spaces(c: str | Column) -> Column:
    """SQL ``TRIM``: removes leading and trailing ASCII spaces only."""
    return F.trim(col(c))


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL."""
    c = col(c)
    return F.when(c != "", c)


def strip_or_null(c: str | Column) -> Column:
    """Strip Unicode whitespace; an empty result becomes NULL."""
    return blank_to_null(strip(c))


def trimmed_or_null(c: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL (the catalogue's 'blank' test)."""
    return blank_to_null(trim_spaces(c))


def is_blank(c: str | Column) -> Column:
    """True for NULL or for text that is empty after trimming spaces."""
    return F.coalesce(trim_spaces(c) == "", F.lit(True))


def division_key(c: str | Column = "division") -> Column:
    """Dashboard grouping key: the trimmed division, case kept, blank as NULL."""
    return trimmed_or_null(c)


def division_upper_key(c: str | Column = "division") -> Column:
    """Search and export key: upper-cased trimmed division, blank as NULL."""
    return F.upper(trimmed_or_null(c))


def like_pattern(term: str, anchor_start: bool = False) -> str:
    """Turn a user search term into a LIKE pattern.

    ``%`` and ``_`` in the term stay live as wildcards, as the catalogue's search
    forms always allowed. A backslash before an ordinary character is dropped,
    since Spark's LIKE rejects such escapes.
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term) and term[i + 1] in "%_\\":
                out.append(term[i : i + 2])
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    body = "".join(out)
    return body + "%" if anchor_start else "%" + body + "%"


def ilike_term(c: str | Column, term: str) -> Column:
    """Case-insensitive substring match with live wildcards."""
    return col(c).ilike(like_pattern(term))


def compose_notation(*parts: str | Column) -> Column:
    """Join the stripped non-empty parts with ', ' ('' when none is left)."""
    return F.concat_ws(", ", *[strip_or_null(p) for p in parts])


# Accent folding. Spark has no Unicode normalizer, so each character of the Latin,
# Greek and Cyrillic blocks is mapped to what NFKD followed by dropping combining marks gives for it,
# where that is one character. Free combining marks are then removed.
def _unmarked(c: str) -> str:
    return "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x))


_LETTERS = [chr(i) for i in (*range(0xA0, 0x250), *range(0x370, 0x530), *range(0x1E00, 0x2000))]
_ACCENTED = "".join(c for c in _LETTERS if len(_unmarked(c)) == 1 and _unmarked(c) != c)
_PLAIN = "".join(map(_unmarked, _ACCENTED))
_COMBINING_RE = r"[\x{0300}-\x{036f}]"


def strip_accents(c: str | Column) -> Column:
    return F.regexp_replace(F.translate(col(c), _ACCENTED, _PLAIN), _COMBINING_RE, "")


def fold_text(c: str | Column) -> Column:
    """Header folding: NBSP to space, strip, drop accents, lower-case, collapse
    whitespace runs to one space."""
    c = F.coalesce(col(c), F.lit(""))
    c = strip(F.regexp_replace(c, "\u00a0", " "))
    c = F.lower(strip_accents(c))
    return F.regexp_replace(c, rf"(?U){_WS}+", " ")


# Space characters whose compatibility decomposition is a plain space.
_SPACE_LIKE_RE = r"[\x{00a0}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]"


def slugify(c: str | Column) -> Column:
    """Machine-safe slug: no accents, lower case, space '-' '/' to '_', other
    non-word characters dropped. NULL stays NULL."""
    c = F.regexp_replace(col(c), _SPACE_LIKE_RE, " ")
    c = F.lower(strip_accents(c))
    c = F.regexp_replace(c, r"[ \-/]", "_")
    return F.regexp_replace(c, r"(?U)[^\p{L}\p{Nd}_]", "")


def format_count_br(c: str | Column) -> Column:
    """Integer with '.' as the thousands separator (1234567 -> '1.234.567')."""
    return F.translate(F.format_number(col(c), 0), ",", ".")


def shorten(c: str | Column, width: int = 80) -> Column:
    """Text cut to ``width`` characters with '...' appended when it was longer."""
    c = F.coalesce(col(c), F.lit(""))
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def normalize_key(c: str | Column, mode: str = "trim", upper: bool = False) -> Column:
    """Key normalization as the catalogue applies it: ``trim`` removes spaces
    only (how keys are read), ``strip`` removes all Unicode whitespace (how
    keys are written); optionally upper-cased."""
    out = trim_spaces(c) if mode == "trim" else strip(c)
    return F.upper(out) if upper else out


def escape_like(term: str) -> str:
    """A term with '%', '_' and backslash escaped, for literal LIKE matching."""
    return term.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def matches(c: str | Column, term: str, anchor: bool = False, literal: bool = False) -> Column:
    """Case-insensitive substring (or, with ``anchor``, prefix) match. By
    default '%' and '_' in the term are wildcards; ``literal`` makes them plain."""
    if literal:
        body = escape_like(term)
        return col(c).ilike(body + "%" if anchor else "%" + body + "%")
    return col(c).ilike(like_pattern(term, anchor_start=anchor))


def fill_default(c: str | Column, value) -> Column:
    """NULL replaced by ``value`` ('' for text, False for flags)."""
    return F.coalesce(col(c), F.lit(value))
