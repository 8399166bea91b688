"""From raw documents to the compressed token store of a training mix.

Each stage takes all rows that the one before it kept.  All stages but the last
return the columns of ``documents``:

1. ``toxicity`` drops documents that the classifier rejects.
2. ``similar_documents`` keeps the document with the least id of each group.
3. ``decontamination`` drops documents that hold a benchmark item.
4. ``source_mix`` repeats or leaves out documents so that sources meet their targets.
5. ``token_store`` encodes the mix and reports each document's place in the store.

A null text is an empty one in every stage.  Rows without an id pass the stages
that compare documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm import decontamination, mixing, similar_documents, token_store, toxicity
from barsmith.llm.storage import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a score below the classifier's threshold."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar ones, and all others."""
    groups = similar_documents.similar_groups(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    return decontamination.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the new token store."""
    return token_store.token_digests(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar_documents", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_store", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
