"""Prepare a document table for training: language, near copies, repeated passages, mix, tokens.

Each stage takes (spark, documents, data folder). ``run`` writes the result of a stage
as Parquet under the session's checkpoint folder and the next stage reads it back.
The first stage numbers the rows, and later ones decide by that number: document ids may
be missing or occur more than once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrflow.llm.byte_pairs import encode_documents
from edrflow.llm.language import UNDETERMINED, fit_language_model, identify_languages
from edrflow.llm.mixing import mix_sources
from edrflow.llm.near_copies import near_copy_classes
from edrflow.llm.queries import LANGUAGE_WEIGHTS, mix_levels
from edrflow.llm.repeats import repeated_passages
from edrflow.sources.catalog import checkpoint_root

# A document goes when no language holds this share of its letters.
MAIN_LANGUAGE_SHARE = 0.5
# Number of a row, given once and kept through all stages.
ROW = "row_id"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a main language, set ``lang`` to it and number the rows."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = identify_languages(rows, fit_language_model(docs), id_col="doc")
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MAIN_LANGUAGE_SHARE))
    kept = [F.col("lang_pred").alias(c) if c == "lang" else F.col(f"doc.{c}") for c in docs.columns]
    return found.select(*kept, F.monotonically_increasing_id().alias(ROW))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each class of near copies."""
    return docs.join(near_copy_classes(docs, id_col=ROW).where("kept").select(ROW), ROW, "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; texts without any stay as they are."""
    changed = repeated_passages(docs, id_col=ROW).where("n_removed > 0").select(ROW, "kept_text")
    text = F.coalesce("kept_text", "text")
    joined = docs.join(changed, ROW, "left")
    return joined.withColumn("n_chars", F.length(text).cast("long")).withColumn("text", text).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by target weights, as many tokens as there are; a text may be taken again."""
    taken = mix_sources(docs, mix_levels(), {"lang": LANGUAGE_WEIGHTS}, max_epochs=2, id_col=ROW).where("copies > 0")
    copies = taken.select(ROW, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return docs.join(copies, ROW).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the token ids."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
