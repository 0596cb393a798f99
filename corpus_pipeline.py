"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. Every stage except the last returns only ``DOCUMENT_COLUMNS``. Null languages, sources and lengths
pass through, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from railtide.llm.decontamination import find_contamination
from railtide.llm.near_duplicates import group_near_duplicates
from railtide.llm.packing import pack_sequences
from railtide.llm.paragraphs import remove_repeated_paragraphs
from railtide.llm.quality import evaluate_quality
from railtide.llm.quality_model import fit_quality_model
from railtide.llm.queries import read_table
from railtide.llm.tokens import count_tokens
from railtide.llm.workspace import Workspace
from railtide.relational import with_columns
from railtide.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return evaluate_quality(docs, model).where("kept").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id (nulls last). Texts without words are all kept."""
    return group_near_duplicates(docs).where("kept").select(*DOCUMENT_COLUMNS)


def cut_repeated_paragraphs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of duplicate lines and passages, and update ``n_chars``.

    Documents that lose all their words, such as duplicate rows, are dropped. Null, empty and short texts are unchanged.
    """
    deduped = remove_repeated_paragraphs(docs).where(
        "n_removed_words = 0 OR kept_text != ''"
    )
    deduped = with_columns(
        deduped,
        text="kept_text",
        n_chars="if(n_removed_words > 0, length(kept_text), n_chars)",
    )
    return deduped.select(*DOCUMENT_COLUMNS)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    flagged = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def plan_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. A null or empty text yields a row with no sequence."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_paragraphs),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("best_fit_packing", plan_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
