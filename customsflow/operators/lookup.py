"""Goods lookups: catalog build, best entry goods per reference, resolution
and classification of goods texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customsflow.functions.dates import is_partner_branch
from customsflow.functions.text import norm_text, partner_reference, ref_key
from customsflow.operators.heavy_keys import HEAVY_ROWS, heavy_keys, join_lookup
from customsflow.operators.rules import Rule, first_match

UNCLASSIFIED = "SIN CLASIFICACION"
PRODUCTIVE = "PRODUCTIVO"
NON_PRODUCTIVE = "NO PRODUCTIVO"


def build_catalog(catalog: DataFrame) -> DataFrame:
    """One row per description key (trimmed, upper-cased, accents kept).

    Blank and NULL descriptions drop; a key listed as productive anywhere is
    productive.  ``listed`` counts catalog rows, ``in_both`` flags keys that
    appear under both classes.
    """
    cls = norm_text("class")
    return (catalog
            .select(norm_text("description").alias("key"), cls.alias("_cls"))
            .filter(F.col("key").isNotNull() & (F.col("key") != F.lit("")))
            .groupBy("key")
            .agg(F.bool_or(F.col("_cls") == PRODUCTIVE).alias("_p"),
                 F.bool_or(F.col("_cls") == NON_PRODUCTIVE).alias("_np"),
                 F.count(F.lit(1)).alias("listed"))
            .select("key",
                    F.when(F.col("_p"), F.lit(PRODUCTIVE)).otherwise(F.lit(NON_PRODUCTIVE)).alias("class"),
                    "listed",
                    F.coalesce(F.col("_p") & F.col("_np"), F.lit(False)).alias("in_both")))


def _greatest_text(g: Column) -> Column:
    # Greatest by the upper-cased form in code points, ties by the text itself.
    return F.max(F.struct(F.upper(g).alias("u"), g.alias("v")))["v"]


def best_goods(entry_goods: DataFrame) -> DataFrame:
    """Greatest non-blank goods text per (reference key, declaration suffix)
    and per reference key, with the count of distinct variants."""
    g = F.trim(F.col("goods"))
    base = (entry_goods
            .filter(F.col("goods").isNotNull() & (g != F.lit("")))
            .select(ref_key("reference").alias("ref_key"),
                    F.right(F.trim(F.col("declaration")), F.lit(7)).alias("decl7"),
                    g.alias("g")))
    fine = (base.filter(F.col("decl7").isNotNull())
            .groupBy("ref_key", "decl7")
            .agg(_greatest_text(F.col("g")).alias("value"), F.countDistinct("g").alias("variants"))
            .select(F.lit("reference_declaration").alias("grain"), "ref_key", "decl7", "value", "variants"))
    coarse = (base.groupBy("ref_key")
              .agg(_greatest_text(F.col("g")).alias("value"), F.countDistinct("g").alias("variants"))
              .select(F.lit("reference").alias("grain"), "ref_key",
                      F.lit(None).cast("string").alias("decl7"), "value", "variants"))
    return fine.unionByName(coarse)


def resolve_goods(shipments: DataFrame, entry_goods: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Adds ``goods_final`` and ``goods_source`` to every shipment row.

    Partner rows (correspondent branch, or a reference containing LT or MNS)
    prefer the entry goods of the same declaration, then their own text,
    then the reference's entry goods; other rows prefer their own text.
    The raw text is the last resort.  Never adds or drops rows: each lookup
    side has one row per key.  References with more than ``heavy_rows`` rows
    are joined without bringing their rows together.
    """
    best = best_goods(entry_goods)
    fine = (best.filter(F.col("grain") == "reference_declaration")
            .select(F.col("ref_key").alias("_rk"), F.col("decl7").alias("_d7"), F.col("value").alias("_fine")))
    coarse = (best.filter(F.col("grain") == "reference")
              .select(F.col("ref_key").alias("_rk"), F.col("value").alias("_coarse")))
    rows = (shipments
            .withColumn("_rk", ref_key("reference"))
            .withColumn("_d7", F.right(F.trim(F.col("declaration")), F.lit(7))))
    # Coarse grain first: the shipments are then partitioned by reference and,
    # where co-partitioning on a subset of keys is allowed, the finer lookup
    # is brought to that partitioning instead of shuffling the shipments again.
    heavy = heavy_keys(rows, ["_rk"], heavy_rows)
    heavy_pairs = None if heavy is None else heavy_keys(rows, ["_rk", "_d7"], heavy_rows)
    joined = join_lookup(join_lookup(rows, coarse, ["_rk"], heavy), fine, ["_rk", "_d7"], heavy_pairs)
    own = F.trim(F.col("goods"))
    own = F.when(own != F.lit(""), own)
    partner = is_partner_branch("branch") | partner_reference("reference")
    fine_c, coarse_c = F.col("_fine"), F.col("_coarse")
    final = F.when(partner, F.coalesce(fine_c, own, coarse_c)).otherwise(F.coalesce(own, fine_c, coarse_c))
    source = (F.when(partner,
                     F.when(fine_c.isNotNull(), "fine").when(own.isNotNull(), "own")
                     .when(coarse_c.isNotNull(), "coarse"))
              .otherwise(F.when(own.isNotNull(), "own").when(fine_c.isNotNull(), "fine")
                         .when(coarse_c.isNotNull(), "coarse")))
    return (joined
            .withColumn("goods_final", F.coalesce(final, F.col("goods")))
            .withColumn("goods_source", F.coalesce(source, F.lit("raw")))
            .drop("_rk", "_d7", "_fine", "_coarse"))


def classify_goods(df: DataFrame, text_col: str, class_rules: list[Rule], catalog: DataFrame,
                   family_rules: list[Rule] | None = None, family_gate: bool = True) -> DataFrame:
    """Adds ``goods_class``, ``class_source``, ``class_priority`` (and
    ``family``, ``family_priority`` when family rules are given).

    Class: first class rule, else the catalog entry of the trimmed
    upper-cased text, else unclassified.  Family: first family rule, only for
    texts that are not non-productive unless ``family_gate`` is False.  The
    catalog is a small fixed table that Spark broadcasts by its size.
    """
    text = F.col(text_col)
    cat = build_catalog(catalog).select(F.col("key").alias("_ckey"), F.col("class").alias("_cclass"))
    # The text is trimmed and upper-cased once; every rule and the catalog key use that copy.
    norm = {r.field: "_ckey" for r in class_rules}
    hit = first_match(class_rules, norm, normalized=True)
    out = (df.withColumn("_ckey", norm_text(text))
           .withColumn("_rule", hit)
           .join(cat, "_ckey", "left"))
    rule_label = F.col("_rule")["label"]
    out = (out
           .withColumn("goods_class", F.coalesce(rule_label, F.col("_cclass"), F.lit(UNCLASSIFIED)))
           .withColumn("class_source", F.when(rule_label.isNotNull(), "rule")
                       .when(F.col("_cclass").isNotNull(), "catalog").otherwise("none"))
           .withColumn("class_priority", F.col("_rule")["priority"])
           .drop("_rule", "_cclass"))
    if family_rules is not None:
        fam = first_match(family_rules, {r.field: "_ckey" for r in family_rules}, normalized=True)
        if family_gate:
            fam = F.when(F.col("goods_class") != F.lit(NON_PRODUCTIVE), fam)
        out = (out.withColumn("_fam", fam)
               .withColumn("family", F.col("_fam")["label"])
               .withColumn("family_priority", F.col("_fam")["priority"])
               .drop("_fam"))
    return out.drop("_ckey")
