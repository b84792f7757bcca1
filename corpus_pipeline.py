"""Prepare a folder's documents for training a language model, stage by stage.

    from corpus_pipeline import run
    sequences = run(spark, folder)

Good documents are kept, repeated lines dropped, one document of each group of
near duplicates kept, secrets masked, and the rest packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import credentials, line_dedup, packing, quality, simhash
from kiln.llm.common import documents, stored, unused_name
from kiln.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality is low or that are toxic; ids may be null or repeated."""
    training = quality.training_texts(docs, load_table(spark, folder, "labels"))
    # never null, and equal only for rows that are alike in all that their quality rests on
    key = unused_name(docs.columns, "row_key")
    keyed = docs.withColumn(key, F.to_json(F.struct("doc_id", F.sha2("text", 256).alias("text"), "source", "lang")))
    good = quality.score_quality(keyed, training, id_col=key).where(F.col("quality") >= quality.KEEP_FROM)
    return keyed.join(good.select(key), key, "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each line that many documents repeat in one of them only."""
    counts = {name: unused_name(docs.columns, name) for name in ("lines_col", "dropped_col")}
    return _recounted(line_dedup.drop_repeated_lines(docs, **counts).select(docs.columns))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of every group of near duplicates."""
    return simhash.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, tokens and keys by a mask."""
    spans = unused_name(docs.columns, "spans")
    found = credentials.find_secrets(docs, spans_col=spans)
    return _recounted(found.withColumn("text", credentials.redact(F.col("text"), F.col(spans))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048."""
    return packing.packed_sequences(docs)


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_near_duplicate),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each on what the one before has stored."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
