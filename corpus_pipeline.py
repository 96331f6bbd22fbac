"""Turn raw documents into packed training sequences: filter, deduplicate lines and documents, mix, and pack.

Every stage takes `(spark, docs, sf_dir)`, and all but the last preserve the input schema. Handling of nulls,
duplicate rows and empty tables follows the underlying operator. Extra columns pass through regardless of name.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import corpus, tokens
from millrace.llm.columns import word_count
from millrace.llm.jobs import packing_layout
from millrace.llm.line_dedup import remove_repeated_blocks
from millrace.llm.mixing import mix_documents
from millrace.llm.quality import QualityThresholds, evaluate_quality
from millrace.llm.simhash import drop_near_duplicates
from millrace.operators.relational import repartition_if_few_splits
from millrace.session import materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or do not match any language in the corpus."""
    return (
        evaluate_quality(
            _wrap_row_in_struct(repartition_if_few_splits(docs), "text", "lang")
        )
        .filter("kept")
        .select("doc.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text blocks that appear in an earlier document.

    Exact duplicates become empty and form a single near-duplicate group in the next stage.
    """
    deduplicated_df = remove_repeated_blocks(
        _wrap_row_in_struct(docs, "doc_id", "text")
    )
    doc = (
        F.col("doc")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return deduplicated_df.select(doc.alias("doc")).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance of at most 3)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the recipe's weights, using the same token counts as packing.

    A document used in two epochs appears twice with its original ID. Documents that line deduplication has left
    below the minimum word count are excluded.
    """
    eligible_df = docs.filter(
        word_count(F.col("text")) >= QualityThresholds().min_words
    )
    token_ids = tokens.encode_token_ids(
        F.col("text"), Path(corpus.get_tokenizer_path()).read_text(encoding="utf-8")
    )
    wrapped_df = _wrap_row_in_struct(eligible_df, "doc_id", "text", "lang", "source")
    return mix_documents(
        wrapped_df,
        corpus.RECIPE,
        corpus.levels(),
        F.length(token_ids) / tokens.TOKEN_ID_BYTES + 1,
    ).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a 4096-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _wrap_row_in_struct(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select `required_columns` plus the full row as a `doc` struct, so columns added later cannot overwrite it."""
    return docs.select(*required_columns, F.struct("*").alias("doc"))
