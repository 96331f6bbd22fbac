"""Jobs that apply each operator to a full table of the example corpus and return a compact result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import corpus, packing, warc, whitening, window_packing
from millrace.llm.columns import with_struct_fields, word_count
from millrace.llm.embedding_dedup import find_near_duplicate_vectors
from millrace.llm.language_model import score_corpus
from millrace.llm.licenses import scan_licenses
from millrace.llm.line_dedup import remove_repeated_blocks
from millrace.llm.merkle import build_manifest
from millrace.llm.mixing import mix_documents
from millrace.llm.pii import detect_pii
from millrace.llm.quality import evaluate_quality
from millrace.llm.simhash import find_near_duplicate_groups
from millrace.operators.relational import repartition_if_few_splits
from millrace.session import materialize_as_table, new_work_dir

HIGH_CONFIDENCE_PII_KINDS = ("email", "ip", "card", "phone")
# License phrases whose exact matches are reported separately from all other matches.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9 and flag the one to keep in each group."""
    return find_near_duplicate_vectors(corpus.read(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence PII spans, plus all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(high_confidence_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    high_confidence_spans = F.filter("spans", lambda span: span.certain)
    pii_df = with_struct_fields(
        detect_pii(corpus.read(spark, data_dir, "documents")), F.struct("spans")
    )
    return pii_df.select(
        "doc_id",
        *map(count_spans, HIGH_CONFIDENCE_PII_KINDS),
        F.sha2(format_spans(high_confidence_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by the example recipe, one row per epoch used. Words are counted as tokens."""
    docs = _read_documents(spark, data_dir, "lang", "source")
    token_count = word_count(F.col("text")).alias("n_tokens")
    token_counts_df = materialize_as_table(
        docs.select(
            "doc_id", corpus.domain().alias("domain"), "lang", "source", token_count
        )
    )
    return mix_documents(
        token_counts_df, corpus.RECIPE, corpus.levels(), F.col("n_tokens")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document positions of exact `BASE_PHRASES` matches, and all notices' labels, top score and spans."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices.label)), ",")

    notices = F.col("notices")
    base_matches = F.filter(
        notices, lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES)
    )
    spans = F.transform(
        notices, lambda notice: F.concat_ws(":", notice.label, notice.start, notice.end)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices.score), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document's text the blocks of lines that already appear in an earlier document."""
    return remove_repeated_blocks(_read_documents(spark, data_dir))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    return score_corpus(_read_documents(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory `archive_dir`, read them back and return record metadata.

    The log of corrupt byte ranges, which should be empty, is written to the `_gaps` table in that directory.
    """
    output_dir = archive_dir or new_work_dir(spark)
    warc.write_archives(corpus.read(spark, data_dir, "pages"), output_dir)
    content_length = F.regexp_extract(
        "http_headers", r"Content-Length: ([0-9]+)", 1
    ).try_cast("long")
    payload_size = F.when(F.col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )
    archive_df = warc.read_archives(spark, output_dir).rows.withColumn(
        "payload_bytes", payload_size
    )
    read_result = warc.ArchiveReadResult(
        materialize_as_table(archive_df.drop("http_headers", "payload"))
    )
    read_result.gaps.write.parquet(f"{output_dir}/_gaps")
    return read_result.records.select(
        warc.extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distances to the nearest corpus language, and whether it passes the filter."""
    return evaluate_quality(_read_documents(spark, data_dir, "lang")).drop(
        "text", "lang"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 4096 tokens."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack `docs`, replacing each chunk's token ids with their CRC-32."""
    chunks_df = packing.tokenize_and_chunk(
        docs, corpus.get_tokenizer_path(tokenizer_dir), corpus.END_OF_DOCUMENT_ID
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Return each embedding's whitened coordinate on each of the top `components`, with fit diagnostics.

    `deviation` is null where it overflows 64 bits; `whitening.whiten` returns the full value.
    """
    embeddings = corpus.read(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = whitening.fit_whitening(embeddings)
    whitened_df = materialize_as_table(
        whitening.whiten(embeddings, model, components).drop("embedding")
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long"),
        "whitened",
        F.lit(model.explained[:components])
        .cast("array<double>")[F.col("axis")]
        .alias("explained"),
        F.lit(whitening.identity_error(whitened_df, components)).alias(
            "identity_error"
        ),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of the documents, each language's subroot, and each document's leaf and proof."""
    return build_manifest(corpus.read(spark, data_dir, "documents"))


def filled_windows(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in padded context windows, with the CRC-32 of its token ids."""
    docs = _read_documents(spark, data_dir)
    tokenizer_path = corpus.get_tokenizer_path(tokenizer_dir)
    chunks_df = window_packing.chunk_documents(
        docs, tokenizer_path, corpus.WINDOW_SEPARATOR_ID
    )
    metadata_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return window_packing.pack_windows(metadata_df)


JOBS = (
    embedding_duplicates,
    personal_data,
    source_mix,
    license_notices,
    deduplicated_lines,
    likelihood_scores,
    archived_pages,
    quality_verdicts,
    packed_pieces,
    simhash_duplicates,
    whitened_embeddings,
    dataset_manifest,
    filled_windows,
)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_if_few_splits(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )
