"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from tests.support import create_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "123 ... !!",
    "Ünï çödé joined 🍺   \x00 İß",
    "x" * 5000,
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "a b a b a b a",
    "#*$%&|<> <|endoftext|> é ́",
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row id doc key node group size lot lane number pool phase cuts checksum cleaned count label "
    "language held_out score kept component_id target positions position removed_chars a.b"
).split()


class TextGenerator(random.Random):
    """Seeded generator of synthetic text built from a set of syllables."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ren tu sa ve or pli dan"
    ) -> None:
        super().__init__(seed)
        self.syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(self.syllables, k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def sentence(self, num_words: int | None = None) -> str:
        return " ".join(self.words(num_words or self.randint(3, 14))).capitalize() + "."

    def text(self, num_sentences: int = 10) -> str:
        return "".join(
            self.sentence() + self.choice("   \n") for _ in range(num_sentences)
        ).strip()

    def junk(self) -> str:
        words = self.words(self.randint(60, 150))
        noisy_texts = [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)]
        return self.choice([*noisy_texts, " ".join(words[:4] * 30)])


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, **columns: list):
    """Create a documents DataFrame with sequential ids from 0 unless ``ids`` is given."""
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    for name, values in columns.items():
        rows = [{**row, name: value} for row, value in zip(rows, values, strict=True)]
    return create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(result, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_rows(result)}


def make_labelled_documents(spark, count: int, seed: int):
    """Return documents and their quality labels. Every fifth document is low quality."""
    generator = TextGenerator(seed)
    quality_flags = [doc_id % 5 > 0 for doc_id in range(count)]
    texts = [
        generator.text(generator.randint(8, 25)) if is_good else generator.junk()
        for is_good in quality_flags
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(is_good)}
        for doc_id, is_good in enumerate(quality_flags)
    ]
    return documents(spark, texts), create_df(spark, labels, "doc_id long, quality int")
