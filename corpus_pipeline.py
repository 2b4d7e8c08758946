"""Turn raw documents into a training mix.

Each stage takes ``(spark, docs, source_dir)`` and works on everything the stage
before it kept.  Its result is written as Parquet and read again, so a lost
executor repeats one stage at most.

    python corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from visitstar.llm.decontaminate import drop_contaminated
from visitstar.llm.jaccard_join import keep_one_of_each
from visitstar.llm.mixture import mixed_documents
from visitstar.llm.personal_data import mask_personal_data
from visitstar.llm.quality_rules import keep_good_documents
from visitstar.session import build_session, shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of similar documents."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, with the words taken of each copy."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
