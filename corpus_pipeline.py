"""Five-stage pipeline from raw documents to packed training sequences. Each stage is written before the next starts.

Each stage takes ``(spark, docs, sf_dir)``; these five need only the documents from the data directory. All but
the last return the retained rows with every column of ``docs``, regardless of its name. Null texts are treated as
empty, long texts are not truncated, and empty input gives empty output. See each operator for its tie-breaking rules.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from creditproof.llm.corpus import read_corpus, apply_verdicts
from creditproof.llm.exact_dedup import DigestIndex
from creditproof.llm.language import (
    extract_document_evidence,
    identify_languages,
    train_text_model,
)
from creditproof.llm.mixing import assign_cyclic_weights, mix
from creditproof.llm.packing import pack_documents
from creditproof.llm.queries import SOURCE_WEIGHTS
from creditproof.llm.simhash import find_near_duplicates
from creditproof.llm.stages import materialize_stage
from creditproof.session import build_session
from creditproof.sources.workspace import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not confidently identified as one of the languages in ``lang``."""
    return apply_verdicts(
        docs,
        identify_languages(extract_document_evidence(docs), train_text_model(docs)),
        col("kept"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. Keep one row with the smallest id, even if rows repeat."""
    return apply_verdicts(
        docs, DigestIndex(spark, resolve_output_dir(spark, None)).add(docs), col("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping one document with the smallest id per group."""
    return apply_verdicts(docs, find_near_duplicates(docs), col("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the standard source weights. Copies share the same ``doc_id``."""
    return apply_verdicts(
        docs, mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)), col("copies")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into sequences, with token ids and a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` via :func:`write_stages` and return the packed chunks."""
    return spark.read.parquet(write_stages(spark, sf_dir, out_dir)[-1])


def write_stages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> list[str]:
    """Write each stage's output as a Parquet table for the next stage to read, and return the table paths.

    Tables are written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Rerunning
    with the same ``out_dir`` resumes after the last completed stage. If the input documents have changed,
    the run fails and a new directory is required.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    docs = read_corpus(spark, sf_dir)
    paths = []
    for name, stage in STAGES:
        paths.append(
            materialize_stage(
                docs, partial(stage, spark, docs, sf_dir), output_dir, name
            )
        )
        docs = spark.read.parquet(paths[-1])
    return paths


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' tables")
    args, spark = parser.parse_args(), build_session()
    for path in write_stages(spark, args.data, args.output):
        print(f"{spark.read.parquet(path).count():15,} rows in {path}")


if __name__ == "__main__":
    main()
