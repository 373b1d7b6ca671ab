"""Synthetic edge-case documents: nulls, empty and very long texts, duplicate rows and duplicate ids."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators themselves use, for testing name collisions.
CLASHING_COLUMNS = """row document line lines kept removed number size token fingerprint component component_id piece length
    offset sequence_id ids chunk id vector label statistics score lot count lane _lanes
    content payload page name spans cut start found weight rank buckets term value item part""".split()


def random_text(num_words: int, seed: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "Two Words",
    "12 345 !?",
    "it's they'll 'S  '' x'llama",
    "ÉCOLE école ǅ İ 蹴球団 👩‍👩‍👧 é",
    "a b  c    d\u0085e\x1c f\x0bg\x0ch\0i 　",
    "<|endoftext|> tabs\tand\r\nreturns\r\n   trailing  ",
    "a" * 40_000,
    random_text(30_000, seed=1),
    "\n".join(random_text(7, seed) for seed in range(1500)),
]
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    *[(50, "a row that is delivered twice")] * 2,
    (51, "one text under this id"),
    (51, "quite another beneath that number"),
    (None, "a document without any id"),
    (2**63 - 1, "Two Words"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS}).coalesce(
        2
    )
