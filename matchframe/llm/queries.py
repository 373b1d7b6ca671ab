"""Entry points that run each corpus operator on a directory of Parquet tables, as ``query(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import bpe
from matchframe.llm.divergence import audit_sources
from matchframe.llm.edit_sensitivity import edit_sensitivity
from matchframe.llm.frames import stored, use_small_arrow_batches
from matchframe.llm.html_text import extract_main_text
from matchframe.llm.importance import HashedNgrams, rank_by_importance
from matchframe.llm.language import LanguageModel, fit_language_model
from matchframe.llm.line_dedup import remove_near_duplicate_lines
from matchframe.llm.neighbours import nearest_neighbours
from matchframe.llm.packing import pack_pieces
from matchframe.llm.pieces import tokenize_into_pieces
from matchframe.llm.quality import QualityModel, document_statistics, fit_quality_model
from matchframe.llm.simhash import find_near_duplicate_groups
from matchframe.llm.substrings import remove_duplicate_passages
from matchframe.llm.warc import read_archives, write_archives
from matchframe.session import new_scratch_folder

MIN_QUALITY_SCORE = 0.3
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, and configure the session to use small Arrow batches for its large rows."""
    use_small_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents that are excluded from training. Documents with a null id are also held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    ).alias("held_out")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model to predict ``lang``, excluding held-out documents."""
    return fit_language_model(docs.filter(~held_out()))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialise the ``statistics`` for each ``doc_id``, so that labels can be joined without shuffling any text."""
    return stored(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )


def train_quality_model(statistics_df: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model to predict ``quality`` from the labelled documents, excluding held-out ones."""
    return fit_quality_model(
        statistics_df.join(
            labels.select("doc_id", "quality").filter(~held_out()), "doc_id"
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenise and pack documents, returning each piece's sequence placement, checksum and, optionally, token ids."""
    pieces_df = tokenize_into_pieces(
        docs,
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces_df if with_ids else pieces_df.drop("ids"), SEQUENCE_TOKENS
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets ``MIN_QUALITY_SCORE``."""
    statistics_df = compute_document_statistics(
        read_table(spark, data_dir, "documents")
    )
    model = train_quality_model(statistics_df, read_table(spark, data_dir, "labels"))
    scored_df = statistics_df.select(
        "doc_id", held_out(), model.score("statistics").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    texts_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each record's metadata. Corrupt records raise an error."""
    scratch_dir = new_scratch_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), scratch_dir, datetime.now(UTC))
    raise_error_expr = (
        "raise_error(concat_ws(' ', fault, 'in', file, 'at byte', offset))"
    )
    return read_archives(spark, scratch_dir).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        f"if(fault IS NULL, record_type, {raise_error_expr}) AS record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to a copy with an edited ending and to the next document."""
    return edit_sensitivity(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, returning one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without near-duplicates of earlier lines, and the removed line numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_near_duplicate_lines(
        docs, threshold=0.8, report_column="removed_lines"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its score, and whether the prediction is ambiguous."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = docs.select(
        "doc_id", held_out(), train_language_model(docs).identify("text").alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.ambiguous",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(
        _resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50+ words, returning each document's word counts and a digest of the remaining text.

    Null text is treated as empty.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_duplicate_passages(docs, window=50, report_column="spans")
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    ).alias("kept")
    removed_count = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_removed"
    )
    return deduplicated_df.select("doc_id", normalised_text, removed_count).selectExpr(
        "doc_id",
        "n_removed + octet_length(kept) - octet_length(replace(kept, ' ')) + int(kept <> '') AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to ``benchmark``, and its rank if it is in the 10% sample."""
    docs, target_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranked_df = rank_by_importance(
        docs,
        target_df,
        HashedNgrams(longest=1, buckets=10_000),
        10,
        least_words=20,
        seed=2024,
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's vocabulary divergence from the others in its language, and its ten most distinctive terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"),
        least_documents=10,
        smoothing=2,
        top_terms=10,
    )
