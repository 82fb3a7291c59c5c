"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage and the input table directory. All stages except
the last preserve the input schema, including extra columns. Empty input produces empty output, and texts are never
truncated. Duplicate rows are processed identically, and only the near-duplicate stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rxassay.functions.sql import with_columns, evaluate_once
from rxassay.llm.decontamination import drop_contaminated
from rxassay.llm.jobs import HOLDOUT_CONDITION, MIX_BUDGET, MIX_EPOCHS, MIX_WEIGHTS
from rxassay.llm.languages import fit_language_model, filter_by_language_score
from rxassay.llm.line_chunks import remove_repeated_chunks
from rxassay.llm.mixing import assign_round_robin_weights, sample_mix
from rxassay.llm.near_duplicates import drop_near_duplicates
from rxassay.llm.rows import pack_columns, unpacked
from rxassay.sources.scratch import TempTables
from rxassay.sources.tables import load


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one corpus language, including null and empty texts.

    The model is trained on the labels in the ``documents`` table. If there are no labels, all documents are kept.
    """
    model = fit_language_model(
        load(spark, sf_dir, "documents").where(f"NOT ({HOLDOUT_CONDITION})")
    )
    return filter_by_language_score(docs, model) if model.languages else docs


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents that become empty as a result.

    Each chunk is kept in the document with the lowest id (nulls first). Texts that were already null or empty are kept.
    """
    packed_df = pack_columns(docs, doc_id="doc_id", text="text").withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_df = with_columns(
        remove_repeated_chunks(packed_df), text=evaluate_once("text")
    ).where("removed_chunks = 0 OR text != ''")
    return unpacked(
        deduped_df,
        text="text",
        n_chars="if(removed_chunks = 0, row.n_chars, length(text))",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates. All null texts are kept.

    Documents shortened by the previous stage are also compared using their original text in the ``documents`` table.
    """
    return drop_near_duplicates(docs, originals=load(spark, sf_dir, "documents"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row each time a document is sampled, with its ``epoch``.

    A null source is treated as its own source, null texts count as zero words, and any existing ``epoch`` is replaced.
    """
    return sample_mix(
        docs, assign_round_robin_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage for the next stage."""
    docs = load(spark, sf_dir, "documents")
    temp_tables = TempTables(spark)
    for _, stage in STAGES:
        docs, _ = temp_tables.next_round(
            stage(spark, docs, sf_dir), documents="count(*)"
        )
    return docs
