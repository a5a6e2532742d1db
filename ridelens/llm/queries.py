"""The corpus jobs: each takes ``(spark, tables_dir)`` and returns its result over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.bpe_codec import decode_documents, encode_documents
from ridelens.llm.exact_copies import find_exact_copies
from ridelens.llm.language import fit_language, identify_language
from ridelens.llm.licences import find_licences, fit_licences
from ridelens.llm.near_copies import find_near_copies
from ridelens.llm.packing import pack_documents
from ridelens.llm.quality import fit_quality, score_quality
from ridelens.llm.repeated_passages import cut_repeated_passages
from ridelens.llm.secret_scan import KINDS, find_secrets
from ridelens.llm.syncmers import compare_with_edits
from ridelens.llm.warc import archive_pages
from ridelens.sources.storage import snapshot
from ridelens.sources.tables import read_table

#: Vocabulary file in the tokenizer folder, and the id that ends a document in it.
VOCABULARY, END_OF_TEXT = "byte_bpe_50k.json", 50256
#: Id that ends a document in packed sequences for models that reserve 2 for it.
DOCUMENT_END = 2
#: A text is good from this chance on.
QUALITY_THRESHOLD = 0.3


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document is in one of so many folds, dealt by its id; ids that are NULL are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document for quality with a model that a fifth of the documents had no part in."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs.where(~in_fold(0, 5)), read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= QUALITY_THRESHOLD, 1).otherwise(0).alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names the language of every document with a model that a quarter of the documents had no part in."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language(docs.where(~in_fold(2, 4)))
    return identify_language(docs.drop("lang"), model).select(
        "doc_id", in_fold(2, 4).alias("held_out"), F.col("language.code").alias("lang_pred"), F.col("language.certainty").alias("score")
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document, decodes its ids again, and returns a digest of both per document."""
    path = tokenizer_path()
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), path)
    return decode_documents(encoded, path).select(
        "doc_id",
        F.expr("CAST(octet_length(token_ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every document, ended by ``DOCUMENT_END``, into sequences of 1,024 tokens; one row per piece with its place."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), DOCUMENT_END)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every document and compares it with an edited version and with the next document."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents with equal texts, the case of A-Z aside, and marks the one of each group that stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts every passage of 400 bytes that occurs more than once and returns the digest of what stays.

    The further column ``text`` is fit for training: it also lacks shorter passages of more than 50 words that occur more than once.
    """
    text = F.coalesce("text", F.lit(""))
    kept = F.coalesce("kept_text", text.cast("binary"))
    found = cut_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), clean_words=51)
    clean = F.make_valid_utf8(F.coalesce(F.col("clean_text").cast("string"), text))
    return found.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2(kept, 256).alias("kept_sha256"), clean.alias("text"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose five-word shingles overlap by 0.8 or more."""
    return find_near_copies(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archives back, and returns what each page's record holds or refers to."""
    records = archive_pages(read_table(spark, tables_dir, "pages"), "2025-01-01T00:00:00Z")
    page = F.regexp_extract("record_id", r"(-?\d+)>", 1).try_cast("long")
    first = F.regexp_extract("refers_to", r"(-?\d+)>", 1).try_cast("long")
    found = records.select(page.alias("page_id"), "record_type", first.alias("refers_to"), F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    found = snapshot(found, "archived-pages")
    responses, revisits = found.where("record_type = 'response'"), found.where("record_type = 'revisit'")
    held = responses.select(F.col("page_id").alias("refers_to"), F.col("size").alias("held_size"), F.col("digest").alias("held_digest")).dropDuplicates(["refers_to"])
    again = revisits.join(held, "refers_to", "left").select("page_id", F.col("held_size").alias("size"), F.col("held_digest").alias("digest"), "record_type", "refers_to")
    both = responses.select(again.columns).union(again)
    return both.withColumnsRenamed({"size": "payload_bytes", "digest": "payload_digest"})


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds every licence statement in the documents and names its family."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licences(docs, fit_licences(docs))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds the secrets of every document: their number by pattern, a digest of those that patterns found, and all places."""
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["kind"].cast("int")), s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(number_of, ["assign", "access", "hex"]), F.sha2(places(by_pattern), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )
