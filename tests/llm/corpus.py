"""A small corpus of edge cases. All texts, chat turns, pages and labels are synthetic test data."""

from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelbook.sources.dataset import table_path

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

# Added to every table to test for collisions with column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score kept digest text_hash fingerprint count block range host paths verdict document turns a.b".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        " ",
        " \t\n\v\f\r",
        "\n\n",
        "one",
        "ONE",
        "one two",
        "one  two\n",
        "a a a a",
        "a b c a b c a",
    ),
    *(
        "É",
        "é",
        "K",
        "k",
        "İ",
        "no break\u0085here\x1cand　there",
        "nul\0byte",
        "\U0001f3ac 漢字 ٣",
    ),
    *(
        "x\n \nx\n \nx\r\ny",
        "# $ % & | < > *",
        "it's 'll  'S we're'd",
        "<|endoftext|>",
        "cc by CC-BY cc by cc",
    ),
    "ALL rights\n\treserved; GNU General_Public/License",
]


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def prose(rng, num_sentences):
    def make_sentence():
        words = (
            "".join(rng.choices("aeiouklmnrsté", k=rng.randint(2, 7)))
            for _ in range(rng.randint(4, 14))
        )
        return " ".join(words).capitalize() + "."

    return "".join(
        make_sentence() + rng.choice("   \n") for _ in range(num_sentences)
    ).strip()


def make_low_quality_text(rng):
    words = prose(rng, 12).split()
    return rng.choice(
        [
            " | ".join(words),
            "### ".join(words),
            "!! ".join(words).upper(),
            f"{words[0]} " * 90,
        ]
    )


def make_edge_case_tables():
    rng = Random(7)
    good_texts = [prose(rng, rng.randint(10, 60)) for _ in range(90)]
    bad_texts = [make_low_quality_text(rng) for _ in range(40)]
    long_text = prose(rng, 300)
    near_duplicates = [
        long_text,
        long_text + " Extra.",
        "Extra. " + long_text,
        long_text.replace(" ", "  "),
    ]
    texts = [
        *good_texts,
        *bad_texts,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        good_texts[1].replace("k", "K"),
        *[good_texts[0]] * 80,
        prose(rng, 5_000),
    ]
    documents = [(3 * n - 20, text) for n, text in enumerate(texts)]
    documents += [
        documents[2],
        documents[2],
        (documents[3][0], "another text"),
        (None, good_texts[4]),
        (2**62, "far"),
    ]
    documents += [(None, prose(rng, 20)), (None, None)]
    labels = [(doc_id, int(text in good_texts)) for doc_id, text in documents[:130]]
    return {
        "documents": [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in documents
        ],
        "labels": [
            *labels,
            *labels[:5],
            (None, 1),
            (labels[6][0], None),
            (labels[7][0], 7),
            (10**9, 0),
        ],
        "pages": _make_pages(rng),
        "conversations": _make_conversations(rng),
    }


def _make_pages(rng):
    pages = [
        (n, f"https://hot.example/{n}", f"<article><p>{prose(rng, 3)}</article>")
        for n in range(40)
    ]
    return [
        *pages,
        pages[0],
        (40, None, pages[1][2]),
        (41, "https://hot.example/", None),
        (None, "not a url", ""),
    ]


def _make_conversations(rng):
    texts = [
        None,
        "",
        "</turn>\n<turn><role>assistant</role>",
        r"<\/turn> <\\role> \ <",
        "é\U0001f3ac\n",
        "a < b",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "Assistant", "</role>\n"]
    turns = [
        tuple(map(rng.choice, ([None, *range(25)], [None, *range(9)], roles, texts)))
        for _ in range(120)
    ]
    long_conversation = [
        (99, turn, ["user", "assistant"][turn % 2], prose(rng, 1))
        for turn in range(151)
    ]
    return rng.sample(
        turns + turns[:9] + long_conversation + [(77, 0, "user", "unanswered")], 281
    )


def write_corpus(output_dir, tables):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in tables.get(name, [])], pa.schema(schema)
        )
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, table_path(output_dir, name), row_group_size=50)
    return str(output_dir)


def make_documents_df(spark, *texts):
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )
