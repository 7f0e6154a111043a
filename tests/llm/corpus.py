"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": ["sk", "or", "yn", "ulf", "gr", "ø", "fj", "st", "en"],
    "south": ["ma", "li", "to", "ción", "ra", "ne", "ñ", "en", "do"],
    "east": ["zh", "ов", "ка", "ра", "ни", "ст", "en", "ый", "ma"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "south") -> str:
    """Generate random words of one to four syllables in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def add_conflicting_columns(df, *names: str):
    """Add dummy columns whose names collide with those that an operator uses or adds."""
    return df.selectExpr("*", *(f"'clutter' AS `{name}`" for name in names))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
