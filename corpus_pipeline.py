"""Build packed training sequences from raw documents: quality filtering, exact and near deduplication, and packing.

Each stage takes a session, the previous stage's output and the dataset directory. All stages except the last preserve
the input schema, including any extra columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelbook.llm.dataset import read_corpus_table
from reelbook.llm.exact_dedup import drop_exact_duplicates
from reelbook.llm.quality_classifier import drop_low_quality
from reelbook.llm.quality_rules import clean_documents
from reelbook.llm.queries import dataset_classifier, packing_index
from reelbook.llm.simhash import drop_near_duplicates
from reelbook.operators.staging import materialize
from reelbook.session import build_session
from reelbook.sources.scratch import scratch_scope
from reelbook.sources.table import Table


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the dataset's labels. Keep all rows if it has none."""
    return drop_low_quality(docs, dataset_classifier(spark, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and drop null, short, repetitive or heavily filtered documents."""
    return clean_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with its position and token ids."""
    return packing_index(docs, with_ids=True)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, location: str) -> dict[str, Table]:
    """Run all stages, commit each output as a table under ``location``, and return the tables by stage name.

    Stages whose table already exists are skipped, so repeating the call resumes an interrupted job. A location must
    therefore be used for only one version of one dataset. Each stage's scratch files are deleted once it commits.
    """
    tables = {name: Table(spark, f"{location}/{name}") for name, _ in STAGES}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not tables[name].exists:
            with scratch_scope():
                tables[name].replace(stage(spark, docs, sf_dir))
        docs = tables[name].read()
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a folder for each stage's result; name it again to resume"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    options = parser.parse_args()
    for name, table in publish(
        build_session(options.cores), options.dataset, options.output
    ).items():
        print(f"{name}: {table.read().count():,} rows in", *table.folders())


if __name__ == "__main__":
    main()
