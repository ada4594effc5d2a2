"""Prepare a training corpus from raw documents, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, passages
that an earlier document holds are cut, documents contaminated by benchmark
text go, and what is left is mixed to the target weights of its sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.llm.common import table
from viewtide.llm.contamination import drop_contaminated
from viewtide.llm.mixing import mix_documents
from viewtide.llm.near_duplicates import keep_one_of_each
from viewtide.llm.repeated_passages import cut_repeats
from viewtide.llm.toxicity import drop_toxic
from viewtide.session import staged

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
