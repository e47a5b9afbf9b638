"""Column functions: dates, business days, bands, money, keys, packaging, rules."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from customsflow.functions import dates as D
from customsflow.functions.money import amount_tier, parse_money, sum_components
from customsflow.functions.packaging import parse_packaging
from customsflow.functions.text import count_items, invoice_key, null_if_missing, ref_key, split_by_prefix
from customsflow.operators.rules import Rule, first_match, like_to_regex


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def brute_business_days(a: dt.date, b: dt.date) -> int:
    if b >= a:
        return sum(1 for i in range((b - a).days + 1) if (a + dt.timedelta(i)).weekday() < 5)
    return -sum(1 for i in range(1, (a - b).days) if (b + dt.timedelta(i)).weekday() < 5)


def test_business_days_fixed_cases(spark):
    def mar(d):
        return dt.date(2026, 3, d)

    cases = [(mar(2), mar(2), 1, 0), (mar(2), mar(6), 5, 4), (mar(6), mar(9), 2, 1), (mar(1), mar(7), 5, 4),
             (mar(7), mar(8), 0, 0), (mar(6), mar(2), -3, 0), (mar(2), mar(23), 16, 15), (None, mar(2), None, None)]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in cases], "a date, b date")
    got = df.select(D.business_days("a", "b").alias("bd"), D.elapsed_business_days("a", "b").alias("e"),
                    D.lead_time_band(D.business_days("a", "b")).alias("band")).collect()
    assert [(r.bd, r.e) for r in got] == [(c[2], c[3]) for c in cases]
    assert [r.band for r in got] == ["0-1", "4-5", "2-3", "4-5", "0-1", "S/D", "16+", "S/D"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1999, 1, 1), dt.date(2030, 12, 31)),
                          st.integers(-40, 40)), min_size=1, max_size=60))
def test_business_days_match_day_by_day_count(spark, pairs):
    rows = [(a, a + dt.timedelta(days=n)) for a, n in pairs]
    got = one(spark, D.business_days("a", "b"), rows, "a date, b date")
    assert got == [brute_business_days(a, b) for a, b in rows]


def test_parse_date_rule(spark):
    texts = ["05/03/2026", "5/3/2026", "2026-03-05 10:00:00", " 05/03/2026 10:30", "31/02/2026", "", None, "S/D",
             "nan", "2026-03-05", "2026-3-5", "05/03/26", "2026-03-05 ENTREGADO", "32/01/2026"]
    got = one(spark, D.parse_date("t"), [(t,) for t in texts], "t string")
    d = dt.date(2026, 3, 5)
    assert got == [d, d, d, d, None, None, None, None, None, d, None, None, d, None]


def test_effective_payment_date_has_no_fallback(spark):
    rows = [("CORRESPONSALIAS ", dt.date(2026, 1, 1), None), ("corresponsalias", None, dt.date(2026, 1, 2)),
            ("PUERTO", dt.date(2026, 1, 3), dt.date(2026, 1, 4))]
    got = one(spark, D.effective_payment_date("b", "p", "o"), rows, "b string, o date, p date")
    assert got == [None, dt.date(2026, 1, 2), dt.date(2026, 1, 3)]


def test_relative_day_and_completeness(spark):
    rows = [(dt.date(2026, 12, 31), "01/01/2027 ENTREGADO", "x"), (dt.date(2027, 1, 1), "  ", "x"),
            (dt.date(2027, 1, 2), "garbage", "x"), (None, "garbage", None), (None, "2026-01-01", None)]
    df = spark.createDataFrame(rows, "d date, dl string, inv string")
    got = df.select(D.relative_day("d", dt.date(2027, 1, 1)).alias("r"),
                    D.completeness_flag("dl", "inv").alias("c")).collect()
    assert [r.r for r in got] == ["ANTERIOR", "HOY", "POSTERIOR", None, None]
    assert [r.c for r in got] == [1, 0, 0, 2, 2]


def test_period_bounds():
    assert D.period_bounds(dt.date(2026, 3, 15), "lag") == (dt.date(2026, 1, 1), dt.date(2026, 2, 28))
    assert D.period_bounds(dt.date(2026, 3, 15), "previous_month") == (dt.date(2026, 2, 1), dt.date(2026, 2, 28))
    assert D.month_range("2024-02") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_money_and_tiers(spark):
    got = one(spark, parse_money("m"), [("$ 1,234.50",), ("nan",), (None,), ("PENDIENTE",), (" 2,018.735 ",)],
              "m string")
    assert got == [Decimal("1234.50"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("2018.74")]
    tiers = one(spark, amount_tier("x"), [(Decimal(v),) for v in ("0", "1", "24999.50", "25000")], "x decimal(18,2)")
    assert tiers == ["SIN CLASIFICAR", "FINANCIADO", "FINANCIADO", "PECE"]
    df = spark.createDataFrame([(Decimal("1.00"), None, Decimal("2.50"), None, None, None)],
                               "duty decimal(18,2), surcharge decimal(18,2), processing_fee decimal(18,2), "
                               "vat decimal(18,2), prevalidation decimal(18,2), prevalidation_vat decimal(18,2)")
    assert df.select(sum_components()).first()[0] == Decimal("3.50")


def test_keys_and_lists(spark):
    assert one(spark, invoice_key("s", "f"), [(" AB", " 17 "), (None, "17"), (None, None)],
               "s string, f string") == ["A17", "17", ""]
    assert one(spark, count_items("c"), [(None,), ("A",), ("A,B",), ("A,B,",), ("",)], "c string") == [0, 1, 2, 3, 0]
    assert one(spark, ref_key("r"), [(" lt25/0001 ",)], "r string") == ["LT250001"]
    assert one(spark, null_if_missing("x"), [("s/d",), (" ",), ("x",)], "x string") == [None, None, "x"]
    df = spark.createDataFrame([("R1", "d1"), ("A1", "d2"), (None, "d3")], "c string, d string")
    orig, amend = split_by_prefix("c", "d")
    assert [tuple(r) for r in df.select(orig, amend).collect()] == [(None, "d1"), ("d2", None), (None, None)]


def test_packaging_parse(spark):
    rows = [("2 CONTENEDORES 40HC (18 PALLETS)", 2), ("1 CONTENEDOR 20DC", 1), ("7 BULTOS", 0),
            ("2 contenedores 40rf (9 pallets) y 19 bultos", 2), (None, 0), ("3 CONTENEDORES 40HC", 2)]
    df = spark.createDataFrame(rows, "p string, n int").select(parse_packaging("p", "n").alias("x"))
    got = [tuple(r.x) for r in df.collect()]
    assert got == [(None, 2, "40HC", "18 PALLETS", False), (None, 1, "20DC", None, False),
                   ("7 BULTOS", None, None, None, None), (None, None, None, None, None),
                   (None, None, None, None, None), (None, 3, "40HC", None, True)]


def test_like_to_regex_semantics(spark):
    cases = [("%FRASCO%%2010%", "FRASCO 10ML 2010", True), ("ETIQUETA_%", "ETIQUETA", False),
             ("ETIQUETA_%", "ETIQUETAS", True), ("A.B%", "AXB", False), ("A.B%", "A.B C", True),
             ("%X", "AX\n", False), ("A%B", "A\nB", True), ("Q\\E%", "Q\\EZ", True)]
    df = spark.createDataFrame([(t,) for _, t, _ in cases], "t string")
    got = df.select(*[F.col("t").rlike(like_to_regex(p)).alias(f"c{i}") for i, (p, _, _) in enumerate(cases)]).collect()
    assert [got[i][i] for i in range(len(cases))] == [e for _, _, e in cases]


def test_first_match_wins_over_longer_rule(spark):
    rules = [Rule(1, "goods", "contains", "BOLT", "X"), Rule(2, "goods", "contains", "RED BOLT", "Y"),
             Rule(3, "goods", "like", "%TAPÓN%", "Z")]
    got = one(spark, first_match(rules), [("red bolt",), (" tapón rojo",), ("tapon",), (None,)], "goods string")
    assert [None if g is None else (g.label, g.priority) for g in got] == [("X", 1), ("Z", 3), None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="AB%", min_size=1, max_size=6), min_size=1, max_size=8),
       st.lists(st.text(alphabet="AB", max_size=8), min_size=1, max_size=30))
def test_like_without_regex_equals_spark_like(spark, patterns, texts):
    from customsflow.operators.rules import like_sql
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    cols = []
    for i, p in enumerate(patterns):
        cols += [F.expr(like_sql("v", p)).alias(f"a{i}"), F.col("v").like(p).alias(f"b{i}")]
    for row in df.select(*cols).collect():
        assert all(bool(row[f"a{i}"]) == bool(row[f"b{i}"]) for i in range(len(patterns)))


def test_format_date_styles(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 5),), (None,)], "d date")
    got = df.select(*[D.format_date("d", s).alias(s) for s in D.DATE_STYLES]).collect()
    assert tuple(got[0]) == ("05/03/2026", 3, "2026-03", "marzo", "5 de marzo de 2026")
    assert all(v is None for v in got[1])
