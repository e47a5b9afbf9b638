"""Goods jobs: catalog build, best entry goods, resolution, classification,
families, rule coverage and the unclassified worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.functions.dates import parse_date
from customsflow.functions.text import norm_text, ref_key
from customsflow.operators import lookup
from customsflow.operators.rules import all_matches, load_rules
from customsflow.plans.snapshots import MAIN_SHEET, consolidate
from customsflow.session import run_dir
from customsflow.sources.sinks import save_results
from customsflow.sources.tables import read_table


def goods_catalog_build(catalog: DataFrame) -> DataFrame:
    """One catalog row per description key; productive wins."""
    return lookup.build_catalog(catalog)


def best_goods_per_reference(entry_goods: DataFrame) -> DataFrame:
    """Greatest non-blank entry goods text per reference (and declaration suffix)."""
    return lookup.best_goods(entry_goods)


def goods_resolution(shipments: DataFrame, entry_goods: DataFrame) -> DataFrame:
    """Resolved goods text of every shipment row."""
    return (lookup.resolve_goods(shipments, entry_goods)
            .select("reference", "declaration", "branch", "goods", "goods_final",
                    F.col("goods_source").alias("source")))


def _distinct_texts(shipments: DataFrame, entry_goods: DataFrame) -> DataFrame:
    return (lookup.resolve_goods(shipments.select("reference", "declaration", "branch", "goods"), entry_goods)
            .select(F.col("goods_final").alias("goods_text")).distinct())


def goods_classification(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame,
                         rules: DataFrame) -> DataFrame:
    """Class of every distinct resolved goods text."""
    texts = _distinct_texts(shipments, entry_goods)
    return (lookup.classify_goods(texts, "goods_text", load_rules(rules, "goods_class"), catalog)
            .select("goods_text", "goods_class", F.col("class_source").alias("source"),
                    F.col("class_priority").alias("rule_priority")))


def goods_family(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame,
                 rules: DataFrame) -> DataFrame:
    """Family of each distinct resolved goods text that is not non-productive."""
    texts = _distinct_texts(shipments, entry_goods)
    return (lookup.classify_goods(texts, "goods_text", load_rules(rules, "goods_class"), catalog,
                                  load_rules(rules, "goods_family"))
            .select("goods_text", "goods_class", "family", F.col("family_priority").alias("rule_priority")))


def goods_rule_coverage(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame,
                        rules: DataFrame) -> DataFrame:
    """Per class rule: texts and rows it wins, texts it matches, and whether it is shadowed."""
    class_rules = load_rules(rules, "goods_class")
    resolved = lookup.resolve_goods(shipments.select("reference", "declaration", "branch", "goods"),
                                    entry_goods)
    # Rows per text first, so the classification runs on distinct texts only.
    per_text = resolved.groupBy(F.col("goods_final").alias("goods_text")).agg(F.count(F.lit(1)).alias("_rows"))
    classified = lookup.classify_goods(per_text, "goods_text", class_rules, catalog)
    text = F.col("goods_text")
    matched = (classified
               .select(F.explode(all_matches(class_rules, {r.field: "goods_text" for r in class_rules})).alias("priority"))
               .groupBy("priority").agg(F.count(F.lit(1)).alias("matched")))
    wins = (classified.filter(F.col("class_priority").isNotNull())
            .groupBy(F.col("class_priority").alias("priority"))
            .agg(F.count(F.lit(1)).alias("texts"), F.sum("_rows").alias("rows")))
    ruleset = (rules.filter(F.col("ruleset") == "goods_class")
               .select("priority", "match", "pattern", "label").distinct())
    return (ruleset.join(wins, "priority", "left").join(matched, "priority", "left")
            .select("priority", "match", "pattern", "label",
                    F.coalesce("texts", F.lit(0)).cast("bigint").alias("texts"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))
            .withColumn("shadowed", (F.col("matched") > 0) & (F.col("texts") == 0)))


def unclassified_goods_worklist(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame,
                                rules: DataFrame) -> DataFrame:
    """Resolved goods texts that end unclassified, with their rows, references and first entry."""
    resolved = lookup.resolve_goods(
        shipments.select("reference", "declaration", "branch", "goods", "entry_date"), entry_goods)
    classified = lookup.classify_goods(resolved, "goods_final", load_rules(rules, "goods_class"), catalog)
    key = norm_text("goods_final")
    return (classified.filter(F.col("goods_class") == lookup.UNCLASSIFIED)
            .groupBy(F.when(key != F.lit(""), key).alias("goods_key"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(ref_key("reference")).alias("refs"),
                 F.min(parse_date("entry_date")).alias("first_seen")))


def goods_lists(consolidated: DataFrame) -> DataFrame:
    """The goods of the consolidated tracking table as catalog rows (description, class).

    The main sheet lists productive goods, the others non-productive ones; a
    text on both lists is productive.
    """
    productive = F.col("sheet") == F.lit(MAIN_SHEET)
    key = norm_text("goods")
    return (consolidated.filter(key.isNotNull() & (key != F.lit("")))
            .groupBy(key.alias("description"))
            .agg(F.coalesce(F.bool_or(productive), F.lit(False)).alias("_p"))
            .select("description", F.when(F.col("_p"), lookup.PRODUCTIVE).otherwise(lookup.NON_PRODUCTIVE).alias("class")))


def catalog_changes(new: DataFrame, old: DataFrame, shipments: DataFrame, entry_goods: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """What a new catalog changes, per key in either, and the shipment rows whose class the catalog decides."""
    before = lookup.build_catalog(old).select("key", F.col("class").alias("old_class"))
    after = new.select(F.col("description").alias("key"), F.col("class").alias("new_class"))
    resolved = lookup.resolve_goods(shipments.select("reference", "declaration", "branch", "goods"), entry_goods)
    # Rows per text first, so that the rules run on distinct texts only.
    per_key = resolved.groupBy(norm_text("goods_final").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    by_catalog = (lookup.classify_goods(per_key, "key", load_rules(rules, "goods_class"), old)
                  .filter(F.col("class_source") != "rule").select("key", "rows"))
    change = (F.when(F.col("old_class").isNull(), "new").when(F.col("new_class").isNull(), "dropped")
              .when(F.col("old_class") != F.col("new_class"), "changed").otherwise("same"))
    return (after.join(before, "key", "full").join(by_catalog, "key", "left")
            .select("key", "new_class", "old_class", change.alias("change"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("shipment_rows")))


def goods_catalog_refresh_from_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the catalog anew from the consolidated tracking table and returns what changes."""
    snapshots, old, rules, shipments, entry_goods = _tables(
        spark, tables_dir, "tracking_snapshots", "goods_catalog", "goods_rules", "shipments", "entry_goods")
    new = save_results({"goods_catalog": goods_lists(consolidate(snapshots))},
                       output_dir or run_dir(spark, "goods-catalog"))["goods_catalog"]
    return catalog_changes(new, old, shipments, entry_goods, rules)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def goods_catalog_build_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goods_catalog_build(read_table(spark, tables_dir, "goods_catalog"))


def best_goods_per_reference_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_goods_per_reference(read_table(spark, tables_dir, "entry_goods"))


def goods_resolution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goods_resolution(*_tables(spark, tables_dir, "shipments", "entry_goods"))


def goods_classification_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goods_classification(*_tables(spark, tables_dir, "shipments", "entry_goods",
                                         "goods_catalog", "goods_rules"))


def goods_family_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goods_family(*_tables(spark, tables_dir, "shipments", "entry_goods", "goods_catalog", "goods_rules"))


def goods_rule_coverage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goods_rule_coverage(*_tables(spark, tables_dir, "shipments", "entry_goods",
                                        "goods_catalog", "goods_rules"))


def unclassified_goods_worklist_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unclassified_goods_worklist(*_tables(spark, tables_dir, "shipments", "entry_goods",
                                                "goods_catalog", "goods_rules"))
