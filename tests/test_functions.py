"""Column expressions against their Python definitions, on generated text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.functions.rules import percent
from shelfspark.functions.text import fold_text, like_pattern, slugify, strip

# Text made of the characters catalogue spreadsheets actually mix: Latin
# letters with and without accents, digits, punctuation and many kinds of
# whitespace (tab, NBSP, em space, line separators).
ALPHABET = "aAbBçÇãÃéÉíÍõÕüÜñÑºª²µ´0123456789 -/_.,:;()\t\n\r\x0b\x0c   　\x1c"
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


# Written by hand: a header, its folded form and its slug.
HEADERS = [
    ("Código", "codigo", "codigo"),
    ("  Data de Localização ", "data de localizacao", "__data_de_localizacao_"),
    ("Č ẽ Ũ ő", "c e u o", "c_e_u_o"),
    ("Nº / Caixa-Maço", "no / caixa-maco", "no___caixa_maco"),
    ("Obs.:\tveja (1ª)", "obs.: veja (1a)", "obsveja_1a"),
    ("a\u00a0\u00a0b", "a b", "a__b"),
    ("e\u0301tica", "etica", "etica"),
    ("Дата й ά ᾧ", "дата и α ω", "дата_и_α_ω"),
    ("", "", ""),
]


@SETTINGS
@given(TEXTS)
def test_strip_is_python_strip(spark, values):
    got = [r[0] for r in _column(spark, values).select(strip("s")).collect()]
    assert got == [v.strip() for v in values]


def test_headers_fold_and_slug(spark):
    got = _column(spark, [h for h, _, _ in HEADERS]).select("s", fold_text("s"), slugify("s")).collect()
    assert [tuple(r) for r in got] == HEADERS


def test_slugify_keeps_null(spark):
    assert _column(spark, [None]).select(slugify("s")).collect()[0][0] is None


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5_000_000), st.integers(0, 5_000_000)), min_size=1, max_size=200))
def test_percent_rounds_like_python(spark, pairs):
    df = spark.createDataFrame(pairs, "p long, w long")
    for scale in (1, 2, 3):
        got = [r[0] for r in df.select(percent("p", "w", scale)).collect()]
        assert got == [round(100 * p / w, scale) if w else 0 for p, w in pairs]


def test_percent_known_values(spark):
    df = spark.createDataFrame([(1, 32), (1, 4000), (0, 0), (1, 200), (323629, 3767321)], "p long, w long")
    assert [r[0] for r in df.select(percent("p", "w")).collect()] == [3.12, 0.03, 0.0, 0.5, 8.59]
    assert df.select(percent("p", "w", 3)).collect()[1][0] == 0.025


def test_like_pattern_keeps_wildcards_live(spark):
    df = _column(spark, ["A_1", "AB1", "AB2", None])
    got = [r[0] for r in df.select(F.col("s").ilike(like_pattern("a_1"))).collect()]
    assert got == [True, True, False, None]
    assert like_pattern("50\\%") == "%50\\%%"
    assert like_pattern("x\\y") == "%xy%"


def test_text_date_formats(spark):
    from shelfspark.functions.dates import format_text_date_br, format_text_datetime_br

    df = _column(spark, ["2024-03-05", "05/03/2024", "not a date", None, "2024-03-05 14:07:09", "31/02/2024"])
    got = [tuple(r) for r in df.select(format_text_date_br("s"), format_text_datetime_br("s")).collect()]
    assert got == [
        ("05/03/2024", "05/03/2024"), ("05/03/2024", "05/03/2024"), ("not a date", "not a date"), ("", ""),
        ("2024-03-05 14:07:09", "05/03/2024 14:07"), ("31/02/2024", "31/02/2024"),
    ]


def test_small_scalar_helpers(spark):
    import datetime as dt
    import json

    from shelfspark.functions.dates import period_label
    from shelfspark.functions.rules import audit_details, grant_target, split_grant_target
    from shelfspark.functions.text import fill_default, matches, normalize_key

    df = spark.createDataFrame([(" a_1 ", "AB1", None)], "x string, y string, z string")
    r = df.select(
        normalize_key("x"), normalize_key("x", "strip", upper=True), matches("y", "a_1"), matches("y", "a_1", literal=True),
        matches(F.lit("A_1x"), "a_1", anchor=True, literal=True), fill_default("z", ""),
        audit_details({"k": "z", "v": "y"}),
    ).first()
    assert tuple(r)[:6] == ("a_1", "A_1", True, False, True, "")
    assert json.loads(r[6]) == {"k": None, "v": "AB1"}
    g = spark.createDataFrame([("division", "DIJUD"), ("page", "audit")], "kind string, target string")
    enc = g.select(grant_target("kind", "target").alias("page"))
    kind, target = split_grant_target("page")
    assert [tuple(x) for x in enc.select(kind, target).collect()] == [("division", "DIJUD"), ("page", "audit")]
    t = spark.createDataFrame([(dt.datetime(2026, 6, 5, 7, 8, 9),)], "t timestamp_ntz")
    assert [t.select(period_label("t", s)).first()[0] for s in ("month", "day", "second")] == [
        "06/2026", "05/06", "05/06/2026 07:08:09"]


def test_filter_period(spark):
    import datetime as dt

    from shelfspark.functions.dates import filter_period

    ts = [dt.datetime(2025, 6, 29, 23, 59), dt.datetime(2025, 6, 30, 0, 0), dt.datetime(2026, 6, 1, 0, 0),
          dt.datetime(2026, 6, 30, 23, 59, 59), dt.datetime(2026, 7, 1, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")

    def kept(cond):
        return [r.t for r in df.where(cond).collect()]

    assert kept(filter_period("t", "month", "2026-06-30")) == ts[2:4]
    assert kept(filter_period("t", "trailing_year", "2026-06-30")) == ts[1:]
    assert kept(filter_period("t", "days", date_from=dt.date(2025, 6, 30), date_to=dt.date(2026, 6, 1))) == ts[1:3]
