"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode."""

import argparse
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factmill.llm import stages
from factmill.llm.tables import read_corpus_table
from factmill.plans.workspace import materialize_and_clean_up, scratch_steps
from factmill.session import get_session
from factmill.sources.outputs import Table

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix_sources),
    ("token_ids", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Only the final result and its token files remain in the shared folder.
    """

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        return docs

    return materialize_and_clean_up(spark, run_stages)


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run all stages, persist their results and the token files under ``output_dir``, and return the results by stage.

    Rerunning with the same ``output_dir`` resumes after the last completed stage, so a failure only loses the stage
    in progress. Use a new ``output_dir`` when the documents or settings change.
    """
    *selection_stages, (encode_name, encode_stage) = STAGES
    encode_stage = partial(
        encode_stage, folder=f"{output_dir}/tokens-{uuid.uuid4().hex[:12]}"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    results = {}
    for name, stage in [*selection_stages, (encode_name, encode_stage)]:
        table = Table(spark, f"{output_dir}/{name}")
        if not table.has_commit(0):
            with scratch_steps(spark):
                table.append(stage(spark, docs, data_dir), 0)
        results[name] = docs = spark.read.parquet(table.commits()[0].folder)
    return results


def main() -> None:
    """Run or resume the pipeline and print the row count of each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the result of each stage and the token files"
    )
    args = parser.parse_args()
    for name, result in run_pipeline(
        get_session("corpus-pipeline"), args.data_dir, args.output
    ).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
