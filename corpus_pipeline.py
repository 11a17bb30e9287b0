"""Prepare training text: filter by quality, deduplicate, decontaminate and tokenise a corpus.

    from corpus_pipeline import run
    run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/tokens")

The tables are ``documents``, ``labels`` and ``benchmark``.  Every stage takes
all documents that the one before it kept.
"""

import os

from proxlex.llm import byte_bpe, decontaminate, exact_dedup, near_dedup, quality
from proxlex.operators.partitioning import materialize


def keep_good_documents(spark, docs, sf_dir):
    """Drop documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_equal_documents(spark, docs, sf_dir):
    """Keep one document of those that are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar_documents(spark, docs, sf_dir):
    """Keep one document of every group linked by a Jaccard similarity of 0.8 or more."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark, docs, sf_dir):
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark, docs, sf_dir):
    """Add the token ids of every text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    return byte_bpe.encode(docs, path)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", keep_one_of_equal_documents),
    ("near duplicates", keep_one_of_similar_documents),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenise),
]


def run(spark, sf_dir):
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
