"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Null, empty and blank texts, a null id, a duplicate row, a duplicate id, min/max bigint ids and multibyte characters.
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (None, "a row that nobody gave an id"),
    (9004, "the very same row comes twice"),
    (9004, "the very same row comes twice"),
    (9005, "one id for"),
    (9005, "two different texts"),
    (-(2**63), "größer, 更大 and \N{GRINNING FACE} at the very start"),
    (2**63 - 1, "größer, 更大 and \N{GRINNING FACE} at the very end\x00"),
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "count data label print rank root row score size start place n_tokens removed_runs evidence".split()


def documents(spark, texts, clashing=False):
    rows = [
        (doc_id, text, "en" if text else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    docs = frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return (
        docs.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})
        if clashing
        else docs
    )


def texts_by_id(texts):
    """Return one text per non-null id in id order, with null texts as "", matching the document comparison operators."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in texts if doc_id is not None)
    )


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


class TextGenerator(random.Random):
    """Generate random text from a few thousand synthetic words with a skewed frequency distribution."""

    def __init__(self, seed):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices("aeioulmnrst", k=self.randint(2, 9)))
            for _ in range(3000)
        ]

    def words(self, n_words):
        return [
            self.vocabulary[int(len(self.vocabulary) * self.random() ** 3)]
            for _ in range(n_words)
        ]

    def text(self, n_words):
        return " ".join(self.words(n_words))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for position in self.sample(range(len(words)), n_edits):
            words[position] = self.choice(self.vocabulary)
        return " ".join(words)
