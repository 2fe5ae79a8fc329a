"""The operators applied to whole tables of a folder: each job takes the session and the
folder holding ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrflow.llm.addresses import judge_addresses
from edrflow.llm.attention import score_texts
from edrflow.llm.byte_pairs import encode_documents
from edrflow.llm.hamming import nearest_codes, sign_codes
from edrflow.llm.language import fit_language_model, identify_languages, in_fold
from edrflow.llm.mixing import mix_sources
from edrflow.llm.near_copies import near_copy_classes
from edrflow.llm.neighbours import link_near_vectors
from edrflow.llm.repeats import repeated_passages
from edrflow.llm.rules import fit_rules, score_quality
from edrflow.llm.vector_codes import codebook_digest, compress_vectors

# Shares of the mix: English is cut back, the smaller languages are raised.
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label."""
    return link_near_vectors(table(spark, data_dir, "embeddings"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return repeated_passages(table(spark, data_dir, "documents")).drop("kept_text", "factors")


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copy_classes(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    return encode_documents(table(spark, data_dir, "documents"), digests=True)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, holding out a seventh of them from learning."""
    held_out = in_fold("doc_id", 7, 2)
    found = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding."""
    codes = sign_codes(table(spark, data_dir, "embeddings"))
    return nearest_codes(codes, codes.where("id % 20 = 0"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, holding out a quarter of the labels from learning."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), in_fold("doc_id", 4, 2)
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    ensemble = fit_rules(docs.where(~held_out).join(labels, "doc_id"))
    return score_quality(docs, ensemble).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of half the corpus takes each document."""
    return mix_sources(table(spark, data_dir, "documents"), mix_levels(), {"lang": LANGUAGE_WEIGHTS}, budget_share=0.5)


def mix_levels() -> dict:
    """Domain (long or short texts), language and source of a document."""
    long_text = F.coalesce(F.length("text"), F.lit(0)) >= 4000
    return {"domain": F.when(long_text, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


# Host and path of addresses that are decided without looking at their words.
ADDRESS_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_addresses(table(spark, data_dir, "pages"), ADDRESS_RULES)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight half-byte codes, with its error and that of all vectors of its label."""
    found, books = compress_vectors(table(spark, data_dir, "embeddings"))
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return found.join(by_label, found["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
