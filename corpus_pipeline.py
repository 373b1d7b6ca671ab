"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory of the input tables.
All stages but the last preserve the input columns, and empty input produces empty output.
Stages process full texts without truncation and ignore columns that they don't reference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm import queries
from matchframe.llm.frames import stored, use_small_arrow_batches
from matchframe.llm.language import UNDETERMINED
from matchframe.llm.line_dedup import remove_near_duplicate_lines
from matchframe.llm.packing import assemble_sequences
from matchframe.llm.quality import document_statistics
from matchframe.llm.simhash import drop_near_duplicates
from matchframe.session import temporary_scratch


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose language is ambiguous, including null texts and texts with no letters.

    The language model is trained on the documents' own ``lang`` column. If there is no training data,
    all rows are kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_arrow_batches(spark)
    model = queries.train_language_model(docs)
    return (
        docs
        if model.languages == (UNDETERMINED,)
        else docs.filter(~model.identify("text")["ambiguous"])
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    If there are no labels, all rows are kept. Null text is scored as an empty string, and duplicate
    rows are either all kept or all dropped.
    """
    use_small_arrow_batches(spark)
    labels = queries.read_table(spark, sf_dir, "labels")
    train_docs = docs.join(labels.filter(~queries.held_out()), "doc_id", "left_semi")
    model = queries.train_quality_model(
        queries.compute_document_statistics(train_docs), labels
    )
    return docs.filter(
        model.score(document_statistics("text")) >= queries.MIN_QUALITY_SCORE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and recompute ``n_chars``.

    Rows whose text is null or becomes empty are kept. Rows with the same id and text are treated as
    one document and get the same result.
    """
    return remove_near_duplicate_lines(docs, threshold=0.8).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words form one cluster."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and assign each segment a position in a training sequence. Null text is treated as empty."""
    use_small_arrow_batches(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet for the next one."""
    return _run_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Write the cleaned corpus as tokenised training sequences to a new Parquet table at ``output_path``.

    Each row has a ``sequence_id``, its token ``ids`` and the start ``offsets`` of its segments.
    Intermediate tables are deleted afterwards, even if the job fails.
    """
    with temporary_scratch(spark):
        segments = queries.pack_documents(
            _run_stages(STAGES[:-1], spark, sf_dir), with_ids=True
        )
        assemble_sequences(segments).write.parquet(output_path)


def _run_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
