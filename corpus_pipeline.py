"""Turns a table of documents into packed training sequences.

The stages drop junk, exact copies and near copies, cut passages that repeat
across documents, and pack what is left. Each stage reads what the one before
it stored, so a failed run can be taken up at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.exact_copies import drop_exact_copies
from ridelens.llm.near_copies import drop_near_copies
from ridelens.llm.packing import pack_documents
from ridelens.llm.quality import fit_quality, score_quality
from ridelens.llm.queries import END_OF_TEXT, QUALITY_THRESHOLD, tokenizer_path
from ridelens.llm.repeated_passages import cut_repeated_passages
from ridelens.sources.storage import snapshot
from ridelens.sources.tables import read_table


def _set_aside(docs: DataFrame, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the columns that a stage adds under other names, and how to name them back afterwards."""
    aside = {f"_given_{c}": c for c in docs.columns if c in names}
    return docs.withColumnsRenamed({c: a for a, c in aside.items()}), aside


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    rows, aside = _set_aside(docs, ["quality_score"])
    good = score_quality(rows, model).where(F.col("quality_score") >= QUALITY_THRESHOLD)
    return good.select(rows.columns).withColumnsRenamed(aside)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of those with the same text, the case of A-Z aside."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles overlap by 0.8 or more."""
    return drop_near_copies(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of more than 50 words, or of 400 bytes or more, that occur more than once; ``n_chars`` follows the text."""
    rows, aside = _set_aside(docs, ["kept_text", "n_removed", "n_spans"])
    cut = cut_repeated_passages(rows, whole_characters=True, words=51)
    text = F.col("kept_text").cast("string")
    changed = F.col("kept_text").isNotNull()
    return cut.withColumns({"text": F.when(changed, text).otherwise(F.col("text")), "n_chars": F.when(changed, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}).select(rows.columns).withColumnsRenamed(aside)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the texts and packs them into sequences of 1,024 tokens; one row per piece, with its ids."""
    return pack_documents(docs, tokenizer_path(), END_OF_TEXT, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near deduplication", keep_one_of_near_copies),
    ("repeated passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
