"""Corpus jobs over whole tables, each a function of the session and the folder that holds the tables."""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (byte_bpe, exact_dedup, hard_negatives, host_trust, importance, language, ngram_join, packing,
                           repeats, token_counts, toxicity, vectors, warc)
from meterline.llm.common import table

URL_RULES = [
    host_trust.Rule("block", "net", "/"),
    host_trust.Rule("allow", "example.net", "/en/"),
    host_trust.Rule("block", "example.com", "/de/"),
    host_trust.Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them, chosen by id, never serves for learning.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``languages`` (the mix of languages in the text).
    """
    documents = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, equal payloads once, and report what reading the archives back gives."""
    index, folder = warc.write_archives(table(spark, tables_dir, "pages"))
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences of at most 1024 tokens as the search finds."""
    definition = byte_bpe.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_documents(table(spark, tables_dir, "documents"), definition, capacity=1024, end=2)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents connected by 3-word shingle similarity of at least 0.9."""
    return ngram_join.ngram_jaccard_groups(table(spark, tables_dir, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, searched among all others."""
    index, center = vectors.build_index(table(spark, tables_dir, "embeddings"))
    return vectors.nearest_neighbours(index, center, index.where("vec_id % 100 = 0"), k=10)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, for sizing a corpus before it is tokenized."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), ranks)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and, where none fits, by its host's standing in the link graph."""
    return host_trust.judge_pages(table(spark, tables_dir, "pages"), URL_RULES)


def tokenizer_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document and report digests of the ids and of the decoded bytes."""
    definition = byte_bpe.read_tokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.round_trips(table(spark, tables_dir, "documents"), definition)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that are equal but for white space, and which copy of each stays."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once from all documents and report what is left."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents"), length=400)
    # Spans end at any byte, so what is left may hold parts of characters; the text shows these as replacement characters.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of them, chosen by id, never serves for learning."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(documents.where(~held_out).select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    return toxicity.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, likelier the more their words resemble the benchmark's."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=25)


def hard_negative_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, in 256ths; every seventh row stands for a wrongly labelled one."""
    rows = table(spark, tables_dir, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return hard_negatives.mine_hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
