r"""Convert conversations into training examples, one per assistant reply.

A turn is formatted as ``<turn><role>user</role>Hello</turn>`` plus a newline. If a role or text contains one of these
four markers, it is escaped by inserting a backslash after its ``<``, in addition to any already there. Escaping is
reversible, leaves all other text unchanged, and prevents content from injecting a turn.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.columns import let, null_to_empty, prefix_scan

# Output size is quadratic in conversation length, so conversations with more examples are split across tasks.
EXAMPLES_PER_TASK = 32

_OPEN = "<turn><role>"
_SPEAK = "</role>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def expand_conversations(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply, including all preceding turns, from rows of ``conv_id, turn, role, text``.

    Each example has ``conv_id``, ``n_turns``, ``is_last``, ``text``, and a loss span in code points, given by
    ``loss_start`` (zero-based) and ``loss_length``, which covers only the text of its last turn. With
    ``keep_unanswered``, a conversation that ends without a reply gets a final example with an empty span.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Nothing is
    truncated, so a conversation must fit in one row, as its last example contains all of it.
    """
    message = F.struct(
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(message)).alias("turns")
    )

    def render(turn: Column) -> Column:
        is_reply = turn.role == target_role
        return F.struct(
            F.concat(
                F.lit(_OPEN),
                escape(turn.role),
                F.lit(_SPEAK),
                escape(turn.text),
                F.lit(_CLOSE),
            ).alias("text"),
            F.when(is_reply, F.length(escape(turn.text))).alias("reply_length"),
        )

    def build_transcript(rendered: Column) -> Column:
        transcript = F.array_join(rendered.text, "")
        return F.struct(
            transcript.alias("transcript"),
            _build_targets(rendered, keep_unanswered).alias("targets"),
        )

    # The inline generator stops Spark from re-rendering a conversation for each downstream filter.
    transcripts = conversations.select(
        "conv_id",
        F.inline(F.array(let(F.transform("turns", render), build_transcript))),
    )
    examples = _split_long_conversations(
        transcripts.withColumn("last", F.array_max("targets.n_turns"))
    ).select("*", F.inline("targets"))
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "n_turns = last AS is_last",
        "left(transcript, end) AS text",
        f"end - {len(_CLOSE)} - loss_length AS loss_start",
        "loss_length",
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""
    split_turns = F.transform(
        F.array_remove(F.split(text, _CLOSE), ""), lambda turn: F.split(turn, _SPEAK)
    )
    return F.transform(
        split_turns,
        lambda parts: F.struct(
            unescape(F.substr(parts[0], F.lit(len(_OPEN) + 1))).alias("role"),
            unescape(parts[1]).alias("text"),
        ),
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_length)"))


def _build_targets(turns: Column, keep_unanswered: bool) -> Column:
    """Return the turn count, end character offset and loss length for each turn that ends an example."""

    def build_target(end_offset: Column, index: Column) -> Column:
        reply_length = turns[index].reply_length
        is_target = reply_length.isNotNull() | (
            F.lit(keep_unanswered) & (index == F.size(turns) - 1)
        )
        loss_length = F.coalesce(reply_length, F.lit(0)).alias("loss_length")
        return F.when(
            is_target,
            F.struct(
                (index + 1).alias("n_turns"), end_offset.alias("end"), loss_length
            ),
        )

    end_offsets = prefix_scan(
        F.transform(turns, lambda turn: F.length(turn.text)), operator.add
    )
    return F.array_compact(F.transform(end_offsets, build_target))


def _split_long_conversations(transcripts: DataFrame) -> DataFrame:
    """Split the targets of long conversations into chunks and repartition only those rows."""
    is_long = F.size("targets") > EXAMPLES_PER_TASK
    chunk_starts = F.expr(f"explode(sequence(1, size(targets), {EXAMPLES_PER_TASK}))")
    chunks = transcripts.filter(is_long).withColumn("first", chunk_starts)
    chunks = chunks.withColumn(
        "targets", F.slice("targets", F.col("first"), EXAMPLES_PER_TASK)
    )
    num_partitions = int(
        transcripts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return transcripts.filter(~is_long).union(
        chunks.repartition(num_partitions, "conv_id", "first").drop("first")
    )
