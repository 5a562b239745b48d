"""Helpers for generating small synthetic test corpora."""

import random

from tests.support import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
FUNCTION_WORDS = "the of and to in".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0",
    "\ufeff🙂 収穫\xa0İß",
    "a\r\nb\x0bc",
    "9" * 5000,
]


def prose(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    """Generate sentences of synthetic words, mixing in function words for the default syllables."""

    def generate_word(index):
        if rng.random() < 0.2 and syllables is SYLLABLES:
            return rng.choice(FUNCTION_WORDS) + " "
        return "".join(rng.choices(syllables, k=3)) + (
            ".\n" if index % 13 == 12 else " "
        )

    return "".join(map(generate_word, range(num_words))).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [words[index]] * 2, [f"new{rng.randrange(3)}"]]
        )
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(2)


def column(df, name):
    """Collect the values of a column, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]
