"""Hand-computed rows for the deliberate behaviours of the goods, document and key operators."""

import datetime as dt
import random
from decimal import Decimal

from customsflow.functions.text import partner_prefix, partner_reference
from customsflow.operators import lookup
from customsflow.operators.rules import Rule
from customsflow.plans import reconcile

RULES = "ruleset string, priority int, field string, match string, pattern string, label string"


def test_catalog_one_row_per_key_productive_wins(spark):
    cat = spark.createDataFrame([(" Tapón ", "NO PRODUCTIVO"), ("TAPÓN", "productivo "), ("", "PRODUCTIVO"),
                                 (None, "PRODUCTIVO"), ("TAPON", "NO PRODUCTIVO")], "description string, class string")
    got = {r.key: (r["class"], r.listed, r.in_both) for r in lookup.build_catalog(cat).collect()}
    assert got == {"TAPÓN": ("PRODUCTIVO", 2, True), "TAPON": ("NO PRODUCTIVO", 1, False)}


def test_family_only_for_texts_that_are_not_non_productive(spark):
    texts = spark.createDataFrame([("caja roja",), ("caja de refaccion",), (None,)], "goods_text string")
    cat = spark.createDataFrame([("X", "PRODUCTIVO")], "description string, class string")
    cls = [Rule(1, "goods", "contains", "REFACCION", "NO PRODUCTIVO")]
    fam = [Rule(1, "goods", "prefix", "CAJA", "EMPAQUE")]
    gated = {r.goods_text: (r.goods_class, r.family)
             for r in lookup.classify_goods(texts, "goods_text", cls, cat, fam).collect()}
    assert gated == {"caja roja": ("SIN CLASIFICACION", "EMPAQUE"), "caja de refaccion": ("NO PRODUCTIVO", None),
                     None: ("SIN CLASIFICACION", None)}
    open_gate = lookup.classify_goods(texts, "goods_text", cls, cat, fam, family_gate=False)
    assert {r.goods_text: r.family for r in open_gate.collect()}["caja de refaccion"] == "EMPAQUE"


def test_best_goods_orders_by_upper_case_then_text(spark):
    rows = [("r1", "0001234", "b"), ("r1", "0001234", "A"), ("r1", "0001234", " "), ("r2", None, "a"),
            ("r2", None, "A"), ("R2", "x", None)]
    best = lookup.best_goods(spark.createDataFrame(rows, "reference string, declaration string, goods string"))
    got = {(r.grain, r.ref_key, r.decl7): (r.value, r.variants) for r in best.collect()}
    assert got == {("reference_declaration", "R1", "0001234"): ("b", 2), ("reference", "R1", None): ("b", 2),
                   ("reference", "R2", None): ("a", 2)}


def test_partner_contains_versus_prefix(spark):
    df = spark.createDataFrame([(" C25-LT01",), ("lt25",), (" mns1",), (None,)], "r string")
    got = [(r.c, r.p) for r in df.select(partner_reference("r").alias("c"), partner_prefix("r").alias("p")).collect()]
    assert got == [(True, False), (True, True), (True, True), (False, False)]


# Document text laid out like a decoded declaration, made up for the test.
DOC = ("PEDIMENTO: 700 0001 ADUANA: 110 PATENTE: 1234\n"
       "ENTRADA: 02/03/2026 PAGO: 04/03/2026\n"
       "IMPORTE PAGADO: $ 1,250.00\n"
       "1 12345678 00 0 0 6 10.000\n"
       "Red widget, boxed\n"
       "2 87654321 00 0 0 6 5.000\n"
       "Blue bolt, loose")
DOC_CAPS = ("NUM. PEDIMENTO 000 5785\n3 PIEZAS\nFECHA ENTRADA 12/02/2026\nFECHA PAGO\n15/02/2026\n"
            "TOTAL EFECTIVO 1,577.38\nPROVEEDOR:   TESORERIA FEDERAL  \n1 30049102 00 0 0 6 1.000\nBOLSA ESTERIL 1G\n")


def test_document_fields_stay_on_one_line(spark):
    docs = spark.createDataFrame([("lt1000001_declaration.pdf", None, None, DOC, None),
                                  ("a.zip/ESCANEO_1.PDF", "a.zip", 3, DOC_CAPS, None),
                                  ("b.pdf", None, None, None, "encrypted document")],
                                 "path string, archive string, member_no int, text string, error string")
    got = {r.file: r for r in reconcile.document_table(docs).collect()}
    one = got["lt1000001_declaration.pdf"]
    assert (one.reference, one.declaration, one.customs_office, one.licence) == ("LT1000001", "7000001", "110", "1234")
    assert (one.entry_date, one.payment_date, one.amount) == (dt.date(2026, 3, 2), dt.date(2026, 3, 4), Decimal("1250.00"))
    assert one.goods == "Red widget, boxed / Blue bolt, loose"
    caps = got["a.zip/ESCANEO_1.PDF"]
    assert caps.reference == "ESCANEO_1" and caps.declaration == "0005785"
    assert caps.payment_date is None and caps.entry_date == dt.date(2026, 2, 12)
    assert caps.supplier == "TESORERIA FEDERAL" and caps.goods == "BOLSA ESTERIL 1G"
    failed = got["b.pdf"]
    assert failed.error == "encrypted document" and failed.declaration is None and failed.goods is None


def test_blank_lookup_values_never_match_and_members_rank_in_archive_order(spark):
    incomplete = spark.createDataFrame([("LT7", "  ", None), ("MNS9", "u-1", "F55")],
                                       "reference string, uuid string, invoice_no string")
    docs = spark.createDataFrame([("z.zip/x_LT7_doc.pdf", "z.zip", 2), ("a.zip/LT7.pdf", "a.zip", 9),
                                  ("a.zip/lt7_b.pdf", "a.zip", 1), ("a.zip/factura_f55.pdf", "a.zip", 4),
                                  ("loose_LT7.pdf", None, None), ("a.zip/U-1_F55.pdf", "a.zip", 5)],
                                 "path string, archive string, member_no int")
    got = sorted((r.reference, r.rank, r.path, r.matched_on)
                 for r in reconcile.document_matches(incomplete, docs).collect())
    assert got == [("LT7", 1, "a.zip/lt7_b.pdf", "reference"), ("LT7", 2, "a.zip/LT7.pdf", "reference"),
                   ("LT7", 3, "z.zip/x_LT7_doc.pdf", "reference"),
                   ("MNS9", 1, "a.zip/factura_f55.pdf", "invoice_no"), ("MNS9", 2, "a.zip/U-1_F55.pdf", "uuid")]
    first = {r.reference: r.path for r in reconcile.first_matches(incomplete, docs).collect()}
    assert first == {reference: path for reference, rank, path, _ in got if rank == 1}


def test_values_of_every_length_are_found_in_names(spark):
    """The index of name pieces finds what a search of every name for every value finds."""
    rng = random.Random(3)

    def word(longest):
        return "".join(rng.choice("AB1_") for _ in range(rng.randint(1, longest)))

    names = [word(14) for _ in range(120)] + ["", "\U0001F4C4AB1"]
    values = sorted({word(9) for _ in range(150)} | {"\U0001F4C4A", ""})
    found = reconcile.names_with(spark.createDataFrame([(v,) for v in values + values[:20]], "value string"),
                                 spark.createDataFrame([(i, f"a.zip/{n.lower()}") for i, n in enumerate(names)],
                                                       "i int, path string"))
    assert sorted((r.value, r.i) for r in found.collect()) == sorted(
        (v, i) for v in values if v for i, n in enumerate(names) if v in n)
