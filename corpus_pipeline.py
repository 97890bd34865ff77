"""Build a shuffled training mix from raw documents in five stages.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the last
preserve the input columns. Every stage processes long texts without truncation, passes through extra columns
regardless of their names, and returns no rows for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.frames import MATERIALIZATION_CONF
from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.language_id import fit_language_model, filter_by_language_score
from orderloom.llm.mixing import resample_documents, compute_sampling_rates
from orderloom.llm.pseudonyms import pseudonymized_text
from orderloom.llm.queries import get_pseudonym_key, read_table
from orderloom.session import build_session, session_settings
from orderloom.sources.scratch import IterationStore


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a labelled language.

    The model is trained on rows with a ``lang`` label and fills in null labels. A tie between languages
    counts as unidentified. Duplicate rows are preserved.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    The 0.8 similarity threshold is inclusive. Rows with null or empty text or a null id never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table; an empty benchmark drops nothing.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so ``n_chars`` remains valid.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return docs.withColumn(
        "text", pseudonymized_text(F.col("text"), get_pseudonym_key(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources and adding or replacing ``copy`` and ``shuffle_key``.

    Null counts as a separate source, and sources with no text are excluded. Duplicate rows get the same copy count.
    """
    return resample_documents(docs, compute_sampling_rates(docs))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    stage_store = IterationStore("corpus")
    with session_settings(spark, MATERIALIZATION_CONF):
        for _, stage in STAGES:
            docs = stage_store.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument("--target", required=True, help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.target)
