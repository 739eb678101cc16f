"""Finding credentials in texts by their form and by their randomness.

Three forms are certain: values assigned to names such as ``password``, cloud
access keys, and long hexadecimal strings. Other long tokens go through a
battery of randomness tests for the encoding they appear to be in: a
chi-squared test of how evenly they use its alphabet, a runs test of how often
they change between letters and digits and upper and lower case, and their
serial correlation. A token is reported if it passes for random and if ordinary
text of its length would hardly ever look so; how hardly is set per length
class so that at most FALSE_SHARE of the reports are expected to be ordinary text.

Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The longest run of such signs from its first one; shorter runs don't count.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Encodings from narrow to wide: the strings in it, and its alphabet.
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENCODINGS = (
    (r"^[0-9]+$", _DIGITS), (r"^[0-9a-f]+$", _DIGITS + "abcdef"), (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^[0-9A-Z]+$", _DIGITS + _UPPER), (r"^[0-9a-z]+$", _DIGITS + _UPPER.lower()),
    (r"^", _DIGITS + _UPPER + _UPPER.lower() + "+/"),
)
# Ordinary tokens: how often two of their signs are equal, and how often neighbours differ in class.
_TEXT_EQUAL, _TEXT_CHANGES = 0.065, 0.1
# How far from random, in standard deviations, a random token may be by each test.
_MOST_DEVIATION = 3.5
FALSE_SHARE = 0.01


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str) -> Column:
    """Every match with its place: an array of structs of start, end and found, in code points."""
    empty = F.array().cast("array<struct<start: int, end: int, found: string>>")

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)  # what lies between the matches
        def add(done: Column, both: Column) -> Column:
            start = done["at"] + F.length(both["gap"])
            end = start + F.length(both["found"])
            one = F.struct(start.alias("start"), end.alias("end"), both["found"].alias("found"))
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(one)).alias("out"))
        both = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
        return F.aggregate(both, F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda done: done["out"])

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: F.when(F.size(f) > 0, place(f)).otherwise(empty))


def _surprise(token: Column) -> Column:
    """How unlike ordinary text a token is, in standard deviations; null if it fails for random."""
    alphabet = F.lit(_ENCODINGS[-1][1])
    for pattern, signs in reversed(_ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(signs)).otherwise(alphabet)
    n = F.length(token).cast("double")
    plain = F.translate(token, "-_", "+/")

    def judge(size: Column, signs: Column) -> Column:
        counts = F.transform(F.split(signs, ""), lambda c: n - F.length(F.replace(plain, c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c)
        # Chi-squared with size - 1 degrees of freedom, as a normal deviate (Wilson and Hilferty).
        chi, free = size * squares / n - n, size - 1
        uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free))
        # Changes of class between neighbours, against what the classes' shares make likely.
        classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, "[0-9+/]", "0"), "[A-Z]", "A"), "[a-z]", "a")
        changes = F.regexp_count(classes, F.lit("0(?=[Aa])|A(?=[0a])|a(?=[0A])")).cast("double")
        share = lambda c: (n - F.length(F.replace(classes, F.lit(c), F.lit("")))) / n
        mixed = 1 - share("0") * share("0") - share("A") * share("A") - share("a") * share("a")
        spread = F.sqrt(F.greatest(n * mixed * (1 - mixed), F.lit(1.0)))
        runs = (changes - (n - 1) * mixed) / spread
        # Correlation of each sign's place in the alphabet with the next one's.
        codes = F.transform(F.split(plain, ""), lambda c: F.instr(signs, c).cast("double"))
        def serial(x: Column) -> Column:
            mean = F.aggregate(x, F.lit(0.0), lambda s, v: s + v) / n
            both = F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0)))
            square = F.aggregate(x, F.lit(0.0), lambda s, v: s + (v - mean) * (v - mean))
            return F.aggregate(both, F.lit(0.0), lambda s, v: s + v) / F.greatest(square, F.lit(1e-9)) * F.sqrt(n)
        random = (uneven < _MOST_DEVIATION) & (F.abs(runs) < _MOST_DEVIATION) & (F.abs(_let(codes, serial)) < _MOST_DEVIATION)
        # The same counts against ordinary text: fewer equal signs, more changes of class.
        pairs = n * (n - 1)
        equal = (_TEXT_EQUAL * pairs - (squares - n)) / F.sqrt(2 * _TEXT_EQUAL * pairs)
        changed = (changes - _TEXT_CHANGES * (n - 1)) / F.sqrt(_TEXT_CHANGES * (1 - _TEXT_CHANGES) * (n - 1))
        return F.when(random, (equal + changed) / F.sqrt(F.lit(2.0)))

    return _let(alphabet, lambda signs: judge(F.length(signs).cast("double"), signs))


def _least_surprise(tokens: DataFrame) -> dict[int, float]:
    """For each length class, the surprise from which tokens are reported.

    Benjamini and Hochberg's procedure on counts of rounded deviates: the lowest
    level at which ordinary text would make up at most FALSE_SHARE of what
    reaches it. ``tokens``: ``length_class`` and ``surprise``, null if not random.
    """
    level = F.least(F.greatest(F.floor(F.col("surprise") * 20), F.lit(0)), F.lit(400))
    counts = tokens.groupBy("length_class", level.alias("level")).count()
    whole = Window.partitionBy("length_class")
    reach = F.sum("count").over(whole.orderBy(F.desc_nulls_last("level")))
    z = F.col("level") / 20
    chance = 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))  # of a normal deviate above z
    ok = counts.select("length_class", "level", reach.alias("reach"), F.sum("count").over(whole).alias("all"), chance.alias("chance"))
    ok = ok.where((F.col("chance") * F.col("all") <= FALSE_SHARE * F.col("reach")))
    return {r[0]: r[1] / 20 for r in ok.groupBy("length_class").agg(F.min("level")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's secrets: ``doc_id`` and ``secrets``, an array of structs of
    ``start``, ``kind`` (a place in KINDS) and ``end``, in order; end is exclusive.

    Null texts count as empty, and empty texts have no secrets. Each row is
    judged on its own, repeated rows included; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", *[matches(F.col("text"), p).alias(k) for k, p in zip(KINDS, (ASSIGN, ACCESS, HEX, TOKEN))])
    value = lambda m: F.regexp_extract(m["found"], ASSIGN, 2)
    span = lambda k: lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(k)).alias("kind"), m["end"].alias("end"))
    certain = F.concat(
        F.transform(F.filter("assign", lambda m: F.length(value(m)) >= 8), span("assign")),
        F.transform("access", span("access")), F.transform("hex", span("hex")))
    rows = rows.select("doc_id", certain.alias("certain"), "random")
    new = F.filter("random", lambda m: ~F.exists("certain", lambda c: (c["start"] < m["end"]) & (m["start"] < c["end"])))
    tried = F.transform(new, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("length_class"),
        _surprise(m["found"]).alias("surprise")))
    rows = materialize(rows.select("doc_id", "certain", tried.alias("tried")))

    least = _least_surprise(rows.select(F.explode("tried").alias("t")).select("t.*"))
    if not least:
        return rows.select("doc_id", F.array_sort("certain").alias("secrets"))
    limits = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    random = F.filter("tried", lambda t: F.coalesce(t["surprise"] >= F.element_at(limits, t["length_class"]), F.lit(False)))
    return rows.select("doc_id", F.array_sort(F.concat("certain", F.transform(random, span("random")))).alias("secrets"))
