"""From raw documents to packed training sequences, in stages that are written and read again.

Each stage takes the session, the documents that the stage before kept, and the folder of the source tables. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import byte_bpe, exact_dedup, language, ngram_join, packing, repeats
from meterline.llm.common import keep, small_side
from meterline.llm.queries import tokenizer_file

# Texts whose main language has less than this share of the words are no text in a known language.
LEAST_LANGUAGE_SHARE = 0.3
# Repeated passages of at least so many words are cut. The search for them begins with repeats of so many bytes, which
# few passages of that many words fall short of.
REPEATED_WORDS = 51
REPEATED_BYTES = 240


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a recognisable language and fill in the language where it is missing."""
    found = language.identify_languages(docs, language.train(docs))
    found = found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    found = small_side(keep(found.select("doc_id", "lang_pred"), "languages"))
    return docs.join(found, "doc_id").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    dropped = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(small_side(keep(dropped, "copies")), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group connected by five-word shingle similarity of at least 0.8."""
    dropped = ngram_join.ngram_jaccard_groups(docs, words=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(small_side(keep(dropped, "near_copies")), "doc_id", "left_anti").select(docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once; documents with nothing left go."""
    return repeats.without_repeats(docs, length=REPEATED_BYTES, words=REPEATED_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, byte_bpe.read_tokenizer(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("identify_language", identify_language),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("remove_passages", remove_passages),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
