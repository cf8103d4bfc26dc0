"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage consumes the output of the previous one, and all but the last return the ``documents``
schema. Empty input produces empty output, and extra columns are dropped. No stage truncates the
text it reads, regardless of length.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub import session
from estatehub.llm import decontamination, jobs, language, lines, simhash
from estatehub.llm.corpus import held_out, read_table
from estatehub.llm.staging import staged_steps

logger = logging.getLogger(__name__)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _select_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    session.configure(spark)
    return docs.select(*COLUMNS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no identifiable language.

    ``lang`` provides the training labels and is not modified. If no row is labeled, as in a raw
    crawl, no model can be trained, so every document that contains a letter is kept.
    """
    docs = _select_documents(spark, docs)
    model = language.LanguageModel.fit(docs.filter(~held_out()))
    if not model.dictionaries:
        logger.warning(
            "no document has a language to learn from, so none is identified"
        )
        return docs.filter(F.col("text").rlike(language.LETTER_PATTERN))
    return language.drop_unidentified(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents with no lines left.

    ``n_chars`` is recomputed. Null and blank texts pass through unchanged.
    """
    deduped_df = lines.drop_duplicate_lines(_select_documents(spark, docs))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` of each SimHash group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(_select_documents(spark, docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    benchmark_df = decontamination.split_question_answer(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(
        _select_documents(spark, docs), benchmark_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text is treated as empty."""
    return jobs.build_packing_plan(_select_documents(spark, docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staged_steps(docs) as steps:
        for _, stage in filter_stages:
            docs = steps.keep(stage(spark, docs, sf_dir))
        return steps.result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(session.start("corpus pipeline"), arguments.input_dir).write.parquet(
        arguments.output_dir
    )
