"""Detect licences and rights statements with ordered signature rules, using Spark built-in functions and no shuffle.

Rules are prefiltered by keyword, so most texts are never matched against a rule's regex. When detections overlap, one
that is contained in another is suppressed, so that "Lesser General Public License" is not also reported as the GPL.
For the remaining overlaps, and for identical spans, the earlier rule takes priority.
"""

import operator
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.columns import array_literal, let, null_to_empty, prefix_scan
from reelbook.llm.license_rules import RULES, Rule

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document and return its ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters. Each detection has a zero-based ``first_word``
    and exclusive ``end_word``, the index of its ``rule``, a ``label``, a ``confidence`` and a ``suppressed`` flag.
    ``labels`` holds the sorted distinct labels of the unsuppressed detections, and ``score`` their highest confidence.
    A text with no detections, such as a null or empty one, has no labels and scores 0.
    """
    translated = F.translate(
        null_to_empty("text"),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), translated, F.lit(" ")), "  +", " "
    )

    def scan_text(text: Column, words: Column) -> Column:
        keywords = F.array_intersect(
            words,
            array_literal(sorted({rule.keyword for rule in rules}), "array<string>"),
        )
        candidate_rules = let(
            keywords,
            lambda found: F.filter(
                _build_rule_table(rules),
                lambda rule: F.array_contains(found, rule.keyword),
            ),
        )
        detections = _resolve_overlaps(
            F.flatten(
                F.transform(candidate_rules, lambda rule: _find_matches(text, rule))
            )
        )
        return F.struct(
            (F.size(words) - 2).cast("bigint").alias("n_words"),
            detections.alias("detections"),
        )

    scan_result = let(
        normalized,
        lambda text: let(F.split(text, " "), lambda words: scan_text(text, words)),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return documents.select("doc_id", F.inline(F.array(scan_result))).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(unsuppressed.label)),
            "score": F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)),
        }
    )


def _build_rule_table(rules: Sequence[Rule]) -> Column:
    """Build an array literal of the rules. Matches include each word's leading space, so spaces count the words."""
    rows = [
        rule._asdict() | {"position": i, "pattern": f" (?:{rule.pattern})(?= )"}
        for i, rule in enumerate(rules)
    ]
    fields = (
        "position int, label string, keyword string, pattern string, confidence double"
    )
    return array_literal(rows, f"array<struct<{fields}>>")


def _find_matches(text: Column, rule: Column) -> Column:
    """Return all matches of a rule.

    Normalized text contains no ``|``, so it is a safe delimiter for splitting into alternating gaps and matches.
    """
    parts = F.split(F.regexp_replace(text, rule.pattern, F.lit("|$0|")), r"\|")
    word_counts = F.transform(
        parts,
        lambda part: F.octet_length(part) - F.octet_length(F.replace(part, F.lit(" "))),
    )

    def build_detections(end_offsets: Column) -> Column:
        def build_detection(end: Column, i: Column) -> Column:
            span = end_offsets[i - 1].alias("first_word"), end.alias("end_word")
            rule_fields = (
                rule.position.alias("rule"),
                rule.label.alias("label"),
                rule.confidence.alias("confidence"),
            )
            return F.when(i % 2 == 1, F.struct(*span, *rule_fields))

        return F.array_compact(F.transform(end_offsets, build_detection))

    return let(prefix_scan(word_counts, operator.add), build_detections)


def _resolve_overlaps(detections: Column) -> Column:
    """Sort the detections so that enclosing spans come first, and flag the suppressed ones."""
    keyed = F.transform(
        detections,
        lambda det: F.struct(det.first_word, -det.end_word, det.alias("detection")),
    )
    return let(
        let(F.sort_array(keyed).detection, _suppress_contained),
        _suppress_lower_priority,
    )


def _suppress_contained(ordered: Column) -> Column:
    def flag_suppressed(running_max_end: Column) -> Column:
        return F.transform(
            ordered,
            lambda det, i: det.withField(
                "suppressed", running_max_end[i] >= det.end_word
            ),
        )

    return let(
        prefix_scan(F.array_prepend(ordered.end_word, 0), F.greatest), flag_suppressed
    )


def _suppress_lower_priority(ordered: Column) -> Column:
    """Suppress detections that overlap an uncontained detection from an earlier rule.

    Uncontained detections never share a start or an end, so one of n words overlaps at most n others on either side.
    """

    def overlaps_earlier_rule(candidates: Column, det: Column, i: Column) -> Column:
        length = det.end_word - det.first_word
        neighbours = F.slice(
            candidates, F.greatest(i + 1 - length, F.lit(1)), 2 * length + 1
        )
        return F.exists(
            neighbours,
            lambda other: (other.rule < det.rule)
            & (other.first_word < det.end_word)
            & (det.first_word < other.end_word),
        )

    def flag_suppressed(candidates: Column) -> Column:
        return F.transform(
            candidates,
            lambda det, i: det.withField(
                "suppressed", overlaps_earlier_rule(candidates, det, i)
            ),
        )

    contained = F.filter(ordered, lambda det: det.suppressed)
    return F.sort_array(
        F.concat(
            contained,
            let(F.filter(ordered, lambda det: ~det.suppressed), flag_suppressed),
        )
    )
