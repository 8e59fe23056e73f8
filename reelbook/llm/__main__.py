"""Apply a corpus operator to Parquet files and write its result as Parquet."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelbook.llm import (
    bpe,
    chat,
    exact_dedup,
    html_extraction,
    licenses,
    lm_scoring,
    packing,
    simhash,
)
from reelbook.llm.quality_classifier import classify, train_classifier
from reelbook.llm.quality_rules import clean_documents
from reelbook.llm.texts import limit_arrow_batch_size
from reelbook.session import build_session
from reelbook.sources.scratch import scratch_scope

# Operators that require only an input DataFrame.
SIMPLE_STAGES = {
    "extract": html_extraction.extract_main_text,
    "clean": clean_documents,
    "licenses": licenses.scan_licenses,
    "dedup": exact_dedup.drop_exact_duplicates,
    "near-dedup": simhash.drop_near_duplicates,
    "chat": chat.expand_conversations,
}


def quality(documents: DataFrame, labels: str) -> DataFrame:
    """Score documents with a classifier trained on a labelled subset."""
    return classify(
        documents,
        train_classifier(documents, documents.sparkSession.read.parquet(labels)),
    )


def likelihood(documents: DataFrame, training: str) -> DataFrame:
    """Score documents with a language model trained on a separate corpus."""
    return lm_scoring.score_documents(
        documents, lm_scoring.train_model(documents.sparkSession.read.parquet(training))
    )


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each document as token ids using a .tiktoken or .json vocabulary."""
    return documents.select(
        "doc_id", bpe.encode("text", _load_vocabulary(vocabulary)).alias("ids")
    )


def pack(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens using a .tiktoken or .json vocabulary."""
    return packing.pack_documents(documents, _load_vocabulary(vocabulary))


def _load_vocabulary(path: str) -> bpe.Vocabulary:
    return (
        bpe.Vocabulary.from_json(path)
        if path.endswith(".json")
        else bpe.Vocabulary.from_ranks(path)
    )


def _parse(argv: Sequence[str] | None) -> Namespace:
    parser = argparse.ArgumentParser(prog="python -m reelbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    path_options = {
        quality: "labels",
        likelihood: "training",
        encode: "vocabulary",
        pack: "vocabulary",
    }
    for name, operator in (
        SIMPLE_STAGES | {operator.__name__: operator for operator in path_options}
    ).items():
        subparser = subparsers.add_parser(
            name, help=operator.__doc__.splitlines()[0], description=operator.__doc__
        )
        subparser.set_defaults(operator=operator, paths=[])
        subparser.add_argument("input")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.add_argument(
            "--cores", type=int, help="run on this many cores of this machine"
        )
        if operator in path_options:
            subparser.add_argument(
                f"--{path_options[operator]}",
                dest="paths",
                metavar="PATH",
                nargs=1,
                required=True,
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parse(argv)
    spark = spark or build_session(args.cores)
    limit_arrow_batch_size(spark)
    with scratch_scope():
        args.operator(spark.read.parquet(args.input), *args.paths).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
