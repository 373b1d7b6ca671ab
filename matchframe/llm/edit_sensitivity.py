"""Measure how well fingerprints distinguish an edited copy from a different document, using a corpus's own texts.

The two similarity scores help choose a near-duplicate threshold for that corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.fingerprints import fingerprint, fingerprint_similarity
from matchframe.session import get_task_count


def _range_partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id, adding to each range a copy of the next range's first document, flagged ``guest``.

    Ranges start at existing ids, so a single shuffle of the texts co-locates every document with its
    successor. The last range wraps around to the first document. Null ids sort first.
    """
    num_partitions = get_task_count(docs.sparkSession)
    keyed = docs.withColumn(
        "place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    )
    quantiles = F.percentile_approx(
        "place",
        [i / num_partitions for i in range(num_partitions)],
        100 * num_partitions,
    )
    # Quantiles are computed as doubles and may not match an actual id, so look up each range's minimum id.
    approx_range_index = _range_index(
        _long_array_literal(keyed.agg(quantiles).first()[0] or [0])
    )
    range_starts = sorted(
        start for _, start in keyed.groupBy(approx_range_index).min("place").collect()
    ) or [0]
    starts_array = _long_array_literal(range_starts)
    bucketed = keyed.withColumn("own", _range_index(starts_array))
    overlap_flags = F.when(
        F.array_contains(starts_array, F.col("place")), F.lit([False, True])
    ).otherwise(F.lit([False]))
    with_overlap = bucketed.withColumn("guest", F.explode(overlap_flags))
    return with_overlap.withColumn(
        "range", F.expr(f"pmod(own - int(guest), {len(range_starts)})")
    ).repartitionById(num_partitions, "range")


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _range_index(range_starts: Column) -> Column:
    return F.size(F.filter(range_starts, lambda start: start <= F.col("place"))) - 1


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Return each document's fingerprint and its similarity to an edited copy and to the next document.

    The edited copy has its last quarter replaced by the start of the next document. Null texts are
    treated as empty, and rows with duplicate ids are ordered by text. Columns other than ``doc_id``
    and ``text`` are ignored, and empty input returns no rows.
    """
    docs = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    # A Python UDF discards the partitioning, so compute fingerprints before the single window. They are shuffled as binary.
    partitioned = _range_partition_with_overlap(
        docs.withColumn("packed", F.unhex(fingerprint("text")))
    )
    range_window = Window.partitionBy("range").orderBy("guest", "place", "text")
    with_next = partitioned.withColumns(
        {f"next_{name}": F.lead(name).over(range_window) for name in ("text", "packed")}
    )
    edited = with_next.filter("NOT guest").selectExpr(
        "doc_id",
        "length(text) AS n_chars",
        "left(text, n_chars - n_chars div 4) || left(next_text, n_chars div 4) AS edited",
        "lower(hex(packed)) AS fingerprint",
        "lower(hex(next_packed)) AS next_fingerprint",
    )
    return edited.withColumn("edited_fingerprint", fingerprint("edited")).select(
        "doc_id",
        F.col("n_chars").cast("long"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next_fingerprint").alias("near_next"),
    )
