"""From raw documents to packed training sequences.

Each stage works on all documents that the stage before has kept and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.chosen_path_join import near_duplicates
from customsflow.llm.language_profiles import UNDETERMINED, learn_profiles
from customsflow.llm.personal_data import mask_personal_data
from customsflow.llm.source_mix import mix_sources
from customsflow.llm.storage import read_corpus, saved
from customsflow.llm.vector_packing import pack_documents


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with no text or no letter in it, and names the language of those that have none given.

    Languages are learned from the documents that have one; where none has,
    it stays NULL.
    """
    found = docs.select(F.struct("*").alias("row"), learn_profiles(docs).predict(F.col("text")).alias("found"))
    lang = F.coalesce("row.lang", F.nullif("found.lang_pred", F.lit(UNDETERMINED)))
    return found.where("found.has_letter").select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates, and one of equal rows."""
    kept = (near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    # Held as one value, the row's own columns can have any name.
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
            .select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
            .dropDuplicates(["id", "text_hash"]).select("row.*"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources come near their target sizes."""
    copies = (mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("mixed_id"))
              .agg(F.max("copies").cast("int").alias("copies")))
    mixed = docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"]))
    return (mixed.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.explode(F.sequence(F.lit(1), copies["copies"])).alias("copy")).select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_identifiers),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
