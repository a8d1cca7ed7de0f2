"""Clean a document table for language-model training, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns what it keeps.
``run`` writes every stage's result as Parquet and reads it back for the next,
so a failed run can go on from the last whole stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import queries as corpus
from cadenza.sources.outputs import materialize, run_dir

STAGES = [
    ("quality rules", corpus.quality_stage),
    ("line dedup", corpus.line_stage),
    ("near duplicates", corpus.duplicate_stage),
    ("benchmark decontamination", corpus.leak_stage),
    ("byte-level BPE", corpus.encode_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the folder ``root`` after all stages, with their token ids."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = corpus.table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, root), f"{folder}/{number}")
    return docs
