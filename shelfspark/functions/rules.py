"""Business rules of the catalogue as Column expressions.

The catalogue has three different notions of a "missing" document and they give
different answers on the same rows, so each has its own expression:

* note rule: ``notes`` contains "não localizado", ignoring case (accents count);
* exact-note rule: ``notes`` equals "Não localizado";
* flag rule: ``located`` is not true (NULL counts as missing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, strip

# The phrase that marks a document as not found on the shelf, as clerks type it.
MISSING_PHRASE = "não localizado"
EXACT_MISSING_NOTE = "Não localizado"

# The five archive divisions.
DIVISIONS = ("DIJUD", "DIPEX", "DIDOP", "DIDOC", "DIDAS")

# Search-attempt statuses: searching, not found, found.
SEARCHING, NOT_FOUND, FOUND = "PROCURANDO", "NAO_ENCONTRADO", "ENCONTRADO"
STATUSES = (SEARCHING, NOT_FOUND, FOUND)

# The thirteen application pages a grant can name.
PAGES = (
    "home", "home_v2", "search", "inserir_dados", "dashboard_divisao",
    "dashboard_divisao_v2", "pesquisar_divisao", "editar_registro", "upload",
    "editar", "insights", "permissions", "audit",
)

# Menu order of the navigation entries a user can see.
MENU_PAGES = (
    "home", "home_v2", "pesquisar_divisao", "verificar_codigo", "dashboard_bi",
    "insights", "permissions", "permissions_audit", "audit",
)

# Division grants are logged in the grant audit under this page prefix.
DIVISION_GRANT_PREFIX = "DIVISAO:"


def note_missing(notes: str | Column = "notes") -> Column:
    """Note rule; NULL notes are not missing (false, never NULL)."""
    return F.coalesce(F.lower(col(notes)).contains(MISSING_PHRASE), F.lit(False))


def exact_note_missing(notes: str | Column = "notes") -> Column:
    return F.coalesce(col(notes) == EXACT_MISSING_NOTE, F.lit(False))


def is_located(located: str | Column = "located") -> Column:
    return F.coalesce(col(located), F.lit(False))


def located_true(located: str | Column = "located") -> Column:
    """Filter form of the located rule: ``located = true`` drops NULL and false
    alike and, unlike ``coalesce``, is pushed down to the Parquet scan."""
    return col(located) == F.lit(True)


def flag_missing(located: str | Column = "located") -> Column:
    return ~is_located(located)


def normalized_status(status: str | Column = "status") -> Column:
    """NULL or empty reads as searching; then strip Unicode whitespace and upper-case."""
    s = col(status)
    return F.upper(strip(F.when(s.isNull() | (s == ""), F.lit(SEARCHING)).otherwise(s)))


def accepted_status(status: str | Column = "status") -> Column:
    """The normalized status when it is one of the three known ones, else NULL."""
    s = normalized_status(status)
    return F.when(s.isin(*STATUSES), s)


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true, as bigint, 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))


def round_half_even_exact(x: Column, scale: int) -> Column:
    """Round a double that isn't negative to ``scale`` (at least 1) decimals the way
    Python's ``round`` does: from the exact binary value, ties to even.

    ``format_number`` and ``round`` start from the shortest decimal text of the
    double and so disagree near ties (0.005 is slightly above 1/200 in binary).
    Here the part after the point is scaled by a power of two into an exact
    integer and compared with the decimal midpoint in exact decimal arithmetic.
    Two fixed scales cover it, so the expression stays small enough for codegen.
    """
    ten_k = 10**scale
    x = x.cast("double")
    whole = F.floor(x)
    rest = x - whole
    dec = "decimal(38,0)"

    def at(s: int) -> Column:
        # rest * 2**s is an exact integer below 2**63 for the values this branch sees.
        two_s = F.expr(f"CAST({2**s} AS {dec})")
        num = (rest * F.lit(float(2**s))).cast("long").cast(dec) * F.lit(ten_k).cast(dec)
        q = F.call_function("div", num, two_s)
        twice_rem = (num - q.cast(dec) * two_s) * F.lit(2).cast(dec)
        up = (twice_rem > two_s) | ((twice_rem == two_s) & ((q % 2) == 1))
        return q + up.cast("long")

    parts = F.when(rest * F.lit(float(ten_k)) < F.lit(0.25), F.lit(0).cast("long")).when(rest >= 2.0**-10, at(62)).otherwise(at(72))
    return F.when(x.isNotNull(), (whole * F.lit(ten_k) + parts).cast("double") / F.lit(float(ten_k)))


def percent(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half-even from the exact double; 0 when whole is 0."""
    part, whole = col(part), col(whole)
    ratio = F.lit(100.0) * part.cast("double") / whole.cast("double")
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(0.0)).otherwise(round_half_even_exact(ratio, scale))


def grant_target(kind: str | Column, target: str | Column) -> Column:
    """The grant log's ``page`` value: the page, or 'DIVISAO:' plus the division."""
    k = col(kind)
    return F.when(k == "division", F.concat(F.lit(DIVISION_GRANT_PREFIX), col(target))).otherwise(col(target))


def split_grant_target(page: str | Column = "page") -> tuple[Column, Column]:
    """The inverse of ``grant_target``: (kind, target) of a grant-log page value."""
    p = col(page)
    is_div = p.startswith(DIVISION_GRANT_PREFIX)
    kind = F.when(is_div, F.lit("division")).otherwise(F.lit("page"))
    target = F.when(is_div, F.substring(p, len(DIVISION_GRANT_PREFIX) + 1, 1 << 30)).otherwise(p)
    return kind, target


def audit_details(fields: dict) -> Column:
    """An audit row's JSON details from ``{key: column}``; NULL values are kept
    as JSON nulls so every key is always present."""
    return F.to_json(F.struct(*[col(v).alias(k) for k, v in fields.items()]), {"ignoreNullFields": "false"})
