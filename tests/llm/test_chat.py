"""Tests for chat templating. All conversations are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from reelbook.llm import chat
from tests.llm.corpus import make_documents_df
from tests.support import rows


def test_applies_chat_template_and_loss_mask(spark):
    turns = [
        (1, 0, "user", "Hi </turn>"),
        (1, 1, "assistant", "a < b"),
        (1, 2, "user", "Bye"),
    ]
    [example] = chat.expand_conversations(
        spark.createDataFrame(turns, ["conv_id", "turn", "role", "text"])
    ).collect()

    assert (
        example.text
        == "<turn><role>user</role>Hi <\\/turn></turn>\n<turn><role>assistant</role>a < b</turn>\n"
    )
    assert example.text[example.loss_start :][: example.loss_length] == "a < b"


def test_escaping_round_trips_and_leaves_no_template_tags(spark):
    texts = [
        "".join(parts)
        for parts in product(["<", "\\", "/", "turn>", "role>", ""], repeat=5)
    ]
    escaped_df = make_documents_df(spark, *texts).withColumn(
        "escaped", chat.escape(F.col("text"))
    )
    assert escaped_df.filter("escaped RLIKE '</?(turn|role)>'").isEmpty()
    assert escaped_df.filter(chat.unescape(F.col("escaped")) != F.col("text")).isEmpty()


def test_long_conversation_is_fully_expanded_across_partitions(spark):
    turns_df = spark.range(4_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "'ok' AS text"
    )
    examples_df = chat.expand_conversations(turns_df).withColumn(
        "task", F.spark_partition_id()
    )
    [(num_examples, num_chars, num_partitions)] = rows(
        examples_df.selectExpr("count(*)", "sum(length(text))", "count(DISTINCT task)")
    )
    assert (num_examples, num_chars) == (
        4_000,
        len("<turn><role>assistant</role>ok</turn>\n") * sum(range(4_001)),
    ) and num_partitions > 1
