"""Queries that run each corpus operator on a full table in a dataset directory, replacing large outputs with hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.llm.boosting import BoostedTrees
from reelbook.llm.bpe import Vocabulary, encode_and_decode
from reelbook.llm.chat import expand_conversations, parse_turns, trainable_text
from reelbook.llm.columns import fold
from reelbook.llm.dataset import read_corpus_table, tokenizer_file
from reelbook.llm.exact_dedup import find_exact_duplicates
from reelbook.llm.html_extraction import extract_main_text
from reelbook.llm.license_rules import RULES
from reelbook.llm.licenses import scan_licenses
from reelbook.llm.lm_scoring import train_and_score
from reelbook.llm.packing import pack_documents
from reelbook.llm.quality_classifier import classify, train_classifier
from reelbook.llm.quality_rules import apply_rules
from reelbook.llm.simhash import find_near_duplicates

# Folds held out from training, used to measure how well each model generalises.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

# Phrases that are reported on every match, even inside a more specific detection.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member of the group is kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    duplicates = find_near_duplicates(_read_documents(spark, data_dir))
    return duplicates.select(
        "doc_id",
        *named_columns(fingerprint="lpad(lower(hex(fingerprint)), 16, '0')"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = classify(
        _read_documents(spark, data_dir), dataset_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        (fold() == CLASSIFIER_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, the line rules it violates, and whether it is kept."""
    return apply_rules(_read_documents(spark, data_dir)).drop("cleaned_text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the count and positions of its base phrase matches."""
    base_rule_indices = [
        index for index, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "base",
        F.filter(
            "detections", lambda detection: detection.rule.isin(base_rule_indices)
        ),
    ).select(
        "doc_id",
        "n_words",
        *named_columns(
            n_base="bigint(size(base))",
            first_word="bigint(array_min(base.first_word))",
            last_word="bigint(array_max(base.first_word))",
            base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
            labels="array_join(sort_array(array_union(base.label, labels)), ',')",
        ),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under PPM and word-count models, both trained on 80% of the documents."""
    held_out = fold() == LANGUAGE_MODEL_TEST_FOLD
    scored = train_and_score(_read_documents(spark, data_dir), training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page as a single line."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), separator=" "
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        *named_columns(n_chars="bigint(length(text))"),
        "path",
        "by_consensus",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded bytes."""
    round_trip = encode_and_decode(
        "text", Vocabulary.from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    )
    digests = named_columns(
        n_tokens="bigint(size(coded.ids))",
        ids_sha256="sha2(concat_ws(' ', CAST(coded.ids AS array<string>)), 256)",
        decoded_sha256="sha2(coded.decoded, 256)",
    )
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", round_trip.alias("coded"))
        .select("doc_id", *digests)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return packing_index(_read_documents(spark, data_dir))


def dataset_classifier(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the dataset's labelled documents, excluding the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        fold() != CLASSIFIER_TEST_FOLD
    )
    return train_classifier(_read_documents(spark, data_dir), labels)


def packing_index(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack the documents and return one row per chunk, with a checksum of the token ids read back from its sequence."""
    sequences = pack_documents(
        documents, Vocabulary.from_json(tokenizer_file("byte_bpe_50k.json"))
    )
    chunks = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    chunks = chunks.withColumn(
        "token_ids", F.expr("substring(token_ids, 4 * offset + 1, 4 * length)")
    )
    index_columns = [
        "doc_id",
        "start",
        "length",
        *named_columns(ids_crc32="crc32(token_ids)"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return (
        chunks.select(*index_columns, "token_ids")
        if with_ids
        else chunks.select(*index_columns)
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, parse them back, and hash each conversation's turns and training targets."""
    examples = expand_conversations(turns, keep_unanswered=True)
    parsed = examples.withColumns(
        {
            "turns": F.when(F.col("is_last"), parse_turns("text")),
            "loss": trainable_text(),
        }
    )
    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    summary_columns = named_columns(
        turns="IF(is_last, size(turns), NULL)",
        digest=f"sha2({transcript_sql}, 256)",
        chars="length(text)",
    )
    aggregations = named_columns(
        n_turns="bigint(max(turns))",
        turns_sha256="max(digest)",
        loss="array_join(sort_array(collect_list(struct(n_turns, loss))).loss, '')",
        formatted_chars="sum(chars)",
        n_examples="count(*)",
    )
    conversations = (
        parsed.select("conv_id", "n_turns", "loss", *summary_columns)
        .groupBy("conv_id")
        .agg(*aggregations)
    )
    loss_columns = named_columns(
        loss_chars="bigint(length(loss))", loss_sha256="sha2(loss, 256)"
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_columns,
        "formatted_chars",
        "n_examples",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
