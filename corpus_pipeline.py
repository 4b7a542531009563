"""Training data pipeline: transform a data directory's ``documents`` table into packed token ID sequences.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

import emberlake.llm.pipeline as stages
from emberlake.session import build_session

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("substring_dedup", stages.remove_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed segments."""
    return stages.run_stages(spark, data_dir, STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack documents for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
