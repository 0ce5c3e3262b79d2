"""Synthetic text, and the edge-case rows that every operator must handle."""

from collections import Counter
from random import Random

LONG_TEXT = " ".join(
    f"word{number % 5_003}" + "\n" * (number % 9 == 0) for number in range(120_000)
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "features",
    "key",
    "place",
    "fingerprint",
    "dropped",
    "ids",
    "`a.b`",
]
EDGE_CASE_SCHEMA = "doc_id bigint, text string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "A row that is delivered twice."),
    (4, "A row that is delivered twice."),
    (5, "One id with a first text."),
    (5, "The same id with another text."),
    (None, "A row that has no id at all."),
    (6, "Straße ΟΔΟΣ İstanbul 汉字 🙂 \x00   <|endoftext|> it's"),
    (-7, LONG_TEXT),
]
EDGE_CASE_ROWS = [
    (*row, None, *["other"] * (len(CONFLICTING_COLUMNS) - 1)) for row in EDGE_CASE_TEXTS
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tus va ne or shi pel do um"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def bag(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
