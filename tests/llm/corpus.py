"""Small synthetic corpora and shared helpers for the LLM tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.operators.frames import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing wh".split(),
    "de": "sch ung ver ein ch ie zu ü ß keit pf tz".split(),
    "es": "ción os as ñ ll rr que ado mente í ue ja".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a\x00b c\x1cd e f g h É é 😀 İ",
    "same line\nsame line\n\n\n \n \nsame line\r\nother # line | <b>",
    "echo " * 70,
    "x" * 70_000 + " " + "x" * 70_001,
    "it's  two spaces , <|endoftext|> 12,5 é !?\n\n end ",
]

# Names that collide with the operators' internal columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "doc row item count chunk start size label name draw kept rejected stays language "
    "fingerprint digest original _word _bits _possible a.b".split()
)


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    """Generate seeded random words of one to four syllables, favoring short words."""
    rng = random.Random(f"{seed}/{language}")
    lengths = rng.choices([1, 2, 3, 4], [4, 4, 2, 1], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new words."""
    rng = random.Random(f"{seed}")
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Return rows with unusual and very long texts, duplicate rows and ids, and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 250_000)], first_id))
    duplicate_row = (first_id + 100, generate_text("twice", 80))
    duplicate_id_rows = [
        (first_id + 101, generate_text(seed, 80)) for seed in ("left", "right")
    ]
    unusual_id_rows = [
        (None, generate_text("no id", 80)),
        (None, None),
        (-(2**62), "z"),
    ]
    return [*rows, duplicate_row, duplicate_row, *duplicate_id_rows, *unusual_id_rows]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``doc_id, text[, lang[, source]]`` rows, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_literal_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_conflicting_columns(df).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """Split the text on ASCII whitespace; ``lower`` lowercases ASCII letters only."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def windows(words: Sequence, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
