"""Pipeline that turns raw documents into packed training sequences.

The last stage returns the position of each document chunk within the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from delaylab.llm import stages
from delaylab.sources.tables import load_table

STAGES = [
    ("language_id", stages.filter_languages),
    ("line_dedup", stages.deduplicate_lines),
    ("simhash_near_dedup", stages.deduplicate_documents),
    ("source_mixing", stages.mix_to_weights),
    ("best_fit_packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    return stages.run_steps(spark, docs, sf_dir, [step for _, step in STAGES])
