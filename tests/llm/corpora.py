"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Extra input columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """text_hash fingerprint component count stays row doc found verdict score kept pack digest salts hits spans
    n_words n_hit item_ids findings token_ids document index n tokenizer host template sha1 original payload""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate words from random syllables. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé wo".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def generate_overlapping_documents(
    seed: int, num_docs: int, alphabet: list[str], separator: str, max_span_length: int
) -> list[Document]:
    """Generate documents from copied spans and noise, so that duplicates overlap at varied lengths and offsets."""
    rng, token_lists = random.Random(seed), [[]]
    for _ in range(num_docs):
        tokens = []
        for _ in range(rng.randrange(5)):
            source = rng.choice([*token_lists[-8:], tokens])
            start = rng.randrange(len(source) + 1)
            tokens += source[start : start + rng.randrange(max_span_length)]
            tokens += rng.choices(alphabet, k=rng.randrange(max_span_length // 2))
        token_lists.append(tokens)
    return list(
        zip(
            rng.sample(range(-5, 10 * num_docs), len(token_lists)),
            map(separator.join, token_lists),
        )
    )


def make_edge_case_documents() -> list[Document]:
    """Return rows with null and blank texts, null IDs, an exact duplicate, a duplicate ID and unusual Unicode."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (None, generate_text(901, 60)),
        (None, None),
        (9004, generate_text(902, 60)),
        (9004, generate_text(902, 60)),
        (9005, generate_text(903, 60)),
        (9005, generate_text(904, 60)),
        (9006, "Ünïcode İ K ΟΔΟΣ 😀 \x00 end"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting nested rows and lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )
