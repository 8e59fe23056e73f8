"""Rule-based quality filtering: remove lines that violate a rule, then reject documents with too much text removed."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.columns import let, null_to_empty
from reelbook.llm.statistics import text_statistics
from reelbook.llm.texts import Texts, map_texts

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SENTENCE_MARK = "[.!?:…。！？।؟۔]"
_NOISE_MARK = r"[!#*$%&|<>=~^_{}]"
_MENU_SEPARATOR = r" [|»›·•>](?: |$)"
_MENU_ENTRY = (
    r"(?i)^\W*(home|menu|search|log ?in|log ?out|sign (in|up)|skip to (main )?content|back to top|read more|click here"
    r"|(next|previous) (page|post|article)|page \d+ of \d+|share( this)?( on \w+)?|leave a (comment|reply))\W*$"
)
_NOTICE = (
    r"(?i)all rights reserved|^\W*(copyright )?(©|\(c\)) ?\d{4}|(we|site) uses? cookies|accept (all )?cookies"
    r"|(our|^\W*) ?(privacy policy|cookie policy|terms of (use|service))|enable javascript|javascript is disabled"
    r"|(subscribe to|sign up for) our newsletter|^\W*(follow us on|powered by|advertisement\W*$)|lorem ipsum dolor"
)
# A longer line containing one of these phrases is treated as prose that quotes it.
_MAX_NOTICE_LENGTH = 200


def badly_punctuated(line: Column) -> Column:
    """Check whether a line has no sentence-ending punctuation, or has at least six noise symbols making up over 15%."""
    noise_count = F.regexp_count(line, F.lit(_NOISE_MARK))
    return ~line.rlike(_SENTENCE_MARK) | (
        noise_count > F.greatest(F.lit(5), 0.15 * F.length(line))
    )


def is_navigation(line: Column) -> Column:
    """Check whether a line is a single menu entry, or three or more delimited entries averaging under 30 characters."""
    separator_count = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
    return line.rlike(_MENU_ENTRY) | (
        separator_count >= F.greatest(F.lit(2), F.floor(F.length(line) / 30))
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether a line is a short legal, cookie, JavaScript or subscription notice."""
    return (F.length(line) <= _MAX_NOTICE_LENGTH) & line.rlike(_NOTICE)


class QualityRules(NamedTuple):
    """Named line-level rules and document-level rejection thresholds."""

    line_rules: Mapping[str, Callable[[Column], Column]] = {
        "navigation": is_navigation,
        "boilerplate": is_boilerplate,
        "punctuation": badly_punctuated,
    }
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeated_percent: int = 50


def apply_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean and evaluate each document, without a shuffle. The columns after ``doc_id`` are:

    - Statistics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a
      word and duplicate an earlier line) and ``n_repeat_words`` (words that are part of a repeated trigram).
    - ``base_failed``: the text has too few words, as null and empty texts do, or too many repeated words.
    - ``kept``: the document passed the base checks and did not have too many characters removed.
    - ``lost_chars``, the sorted names of the ``broken_rules``, and the ``cleaned_text``. A removed line is attributed
      to the first rule it violates. Blank lines are preserved, so a text with no violations is returned unchanged.
    """
    return documents.select("doc_id", _evaluate_rules(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the passing documents with all their columns, with ``text`` cleaned and ``n_chars`` updated if present."""
    result_col = "verdict".ljust(max(map(len, documents.columns)) + 1, "_")
    text = F.col(result_col).cleaned_text
    updates = {"text": text}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    return (
        documents.withColumn(result_col, _evaluate_rules(rules))
        .filter(F.col(result_col).kept)
        .withColumns(updates)
        .drop(result_col)
    )


def _evaluate_rules(rules: QualityRules) -> Column:
    """Return one result struct per row. Using a generator (``explode``) stops Spark from recomputing it for a filter."""

    def evaluate_document(doc: Column) -> Column:
        counts, lines = doc.counts, doc.lines
        is_repetitive = (
            100 * counts.n_repeat_words > rules.max_repeated_percent * counts.n_words
        )
        base_failed = (counts.n_words < rules.min_words) | is_repetitive
        removed = F.filter(lines, lambda line: line.broken.isNotNull())
        remaining = F.filter(lines, lambda line: line.broken.isNull())
        lost_chars = F.length(F.array_join(removed.text, "")).cast("bigint")
        return F.struct(
            *(counts[name].alias(name) for name in _COUNT_FIELDS),
            base_failed.alias("base_failed"),
            (
                ~base_failed & (100 * lost_chars <= rules.max_lost_percent * doc.chars)
            ).alias("kept"),
            lost_chars.alias("lost_chars"),
            F.sort_array(F.array_distinct(removed.broken)).alias("broken_rules"),
            F.array_join(remaining.text, "\n").alias("cleaned_text"),
        )

    def evaluate_line(line: Column) -> Column:
        violations = (
            F.when(predicate(line), name)
            for name, predicate in rules.line_rules.items()
        )
        first_violation = F.coalesce(*violations, F.lit(None).cast("string"))
        return F.struct(
            line.alias("text"),
            F.when(line.rlike(r"\S"), first_violation).alias("broken"),
        )

    doc_metrics = F.struct(
        map_texts(
            "text",
            _compute_counts,
            ", ".join(f"{name} bigint" for name in _COUNT_FIELDS),
        ).alias("counts"),
        F.transform(F.split(null_to_empty("text"), "\n"), evaluate_line).alias("lines"),
        F.length(null_to_empty("text")).cast("bigint").alias("chars"),
    )
    return F.explode(F.array(let(doc_metrics, evaluate_document)))


def _compute_counts(texts: Texts) -> pa.Array:
    counts = text_statistics(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in _COUNT_FIELDS], _COUNT_FIELDS
    )
