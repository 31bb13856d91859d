"""Convert raw documents to token ids: language filtering, deduplication, mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source> <output>

Each stage is written as Parquet and read back by the next. All but the last preserve the input
columns, including any extra ones. In every stage, empty input produces empty output and long
texts are never truncated.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.llm import bpe, jaccard, language, mixing
from waymeter.llm.frames import wrap_row, read_table, text_or_empty
from waymeter.session import build_session
from waymeter.sources import files

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop unidentified documents.

    A document is dropped if its text is null, has no letters or scores below ``MIN_LANGUAGE_SCORE``
    for every trained language, regardless of its own label. If there are no labels, all rows are
    dropped. Ids are ignored, so duplicate rows are kept or dropped together.
    """
    model = language.fit_language_model(docs)
    scored_df = language.identify_languages(wrap_row(docs, text=F.col("text")), model)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.75 on five-word shingles).

    Null and empty texts never match and are kept, as are rows with a null id. Rows that share an
    id, including exact duplicates, are first reduced to the one with the maximum text value.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the default source mix and return them in mix order.

    Null and empty texts have no words and are dropped. A null source or id is treated as a regular
    value. Rows with the same id and source get the same repeat count and are adjacent.
    """
    return mixing.materialize_mix(docs, mixing.plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids and whether they decode to the original text.

    All rows are kept, including duplicates and nulls. A null or empty text has no tokens. Row order
    is preserved within each input file, so every file remains a contiguous range of the mix.
    """
    encoded_df = bpe.encode_texts(docs, packed=True, offsets=False, decoded=True)
    round_trip = F.col("decoded_bytes") == text_or_empty("text").cast("binary")
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, each into a new subfolder of ``output``."""
    output_dir = files.resolve_output_dir(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
