"""Jobs over the ``documents``, ``pages``, ``benchmark`` and ``embeddings`` tables, using default parameters."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.sql import with_columns, literal, is_in, project, aggregate_by
from rxassay.llm.decontamination import find_contamination
from rxassay.llm.jaccard_join import jaccard_components
from rxassay.llm.languages import fit_language_model, identify_languages
from rxassay.llm.line_chunks import remove_repeated_chunks
from rxassay.llm.mixing import WORD_COUNT, assign_round_robin_weights, plan_mixes
from rxassay.llm.near_duplicates import label_near_duplicates
from rxassay.llm.secrets import BASE_RULES, scan_secrets
from rxassay.llm.templates import extract_main_text
from rxassay.llm.vector_codes import encode_vectors, fit_codebooks
from rxassay.operators.skew import Lookup
from rxassay.sources.outputs import resolve_output_root
from rxassay.sources.scratch import stored_table
from rxassay.sources.tables import load

# Selects the 25% of documents held out of language model training for evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"

# Training mix settings: round-robin source weights, budget as a multiple of the corpus size, and maximum epochs.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page by removing its site's template."""
    return extract_main_text(load(spark, data_dir, "pages"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already appear in an earlier document."""
    deduplicated_df = remove_repeated_chunks(load(spark, data_dir, "documents"))
    return project(
        deduplicated_df,
        "doc_id",
        "text",
        "removed_chunks",
        n_chars="bigint(length(text))",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the id of its near-duplicate cluster."""
    return project(
        label_near_duplicates(load(spark, data_dir, "documents")),
        "doc_id",
        "class_id",
        "is_kept",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    documents_df = with_columns(
        load(spark, data_dir, "documents"), held_out=HOLDOUT_CONDITION
    )
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.where("NOT held_out"))
    )
    return project(
        predictions_df, "doc_id", "held_out", "lang_pred", "score", "lang_family"
    )


def document_secrets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the credentials found in each document. Reruns with the same output directory are incremental."""

    def format_findings(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    scanned_df = scan_secrets(
        load(spark, data_dir, "documents"),
        f"{resolve_output_root(spark, output_dir)}/secrets/ledger",
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return project(
        scanned_df,
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(findings, span -> span.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({format_findings(f'filter(findings, span -> {is_in("span.kind", kinds)})')}, 256)",
        spans=format_findings("findings"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, as exact or near-exact matches."""
    contamination_df = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return project(contamination_df, "doc_id", "contaminated", "matches")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    word_counts_df = stored_table(
        project(
            load(spark, data_dir, "documents"), "doc_id", "source", words=WORD_COUNT
        )
    )
    plan_df = plan_mixes(
        word_counts_df,
        assign_round_robin_weights(word_counts_df, MIX_WEIGHTS),
        [MIX_BUDGET],
        MIX_EPOCHS,
        size="words",
    )
    return project(
        plan_df,
        "doc_id",
        "size",
        "source_size",
        target="targets[0]",
        taken="size * copies[0]",
        source="source",
    )


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component (Jaccard >= 0.9 on three-word shingles)."""
    return jaccard_components(load(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight codebook indices and report the quantization error per vector and per label."""
    embeddings_df = project(
        load(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        label="struct(label)",
    )
    codebooks = fit_codebooks(embeddings_df)
    encoded_df = stored_table(
        encode_vectors(embeddings_df, codebooks).drop("embedding")
    )
    label_error_lookup = Lookup(
        aggregate_by(encoded_df, ["label"], label_error="try_sum(error)"), "label"
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    codes_df = with_columns(
        label_error_lookup.join(encoded_df), code="lower(hex(code))"
    )
    return project(
        codes_df,
        "vec_id",
        "code",
        "error",
        "label_error",
        codebooks_sha256=literal(digest),
    )
