"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "rank text_hash document result chunk bucket key size words shard draw place hash part first "
    "row rows value order head lines others runs n_removed score predicted lang_pred kept keep_id "
    "copies piece length offset n_words label suspect _slice hits toxic entry word run n node"
).split()


def make_random_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [
            (doc_id, text, lang, source, text and len(text) or 0)
            for doc_id, text, source, lang in padded_rows
        ],
        SCHEMA,
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and long texts, duplicates and one id with two texts."""
    shared_text = make_random_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, f"{make_random_text(2, 30)} {shared_text}", "a", "en"),
        (5, f"{shared_text}\n{make_random_text(3, 30)}", "b", "en"),
        (5, f"{shared_text}\n{make_random_text(3, 30)}", "b", "en"),
        (6, make_random_text(4, 25), "a", "de"),
        (6, f"{make_random_text(4, 25)} é 😀 \x00", None, "de"),
        (None, f"{make_random_text(4, 25)} tail", "a"),
        (None, None),
        (-7, f"{make_random_text(5, 30_000)} {'again ' * 300}", "c", "fr"),
        (2**62, f"{'x' * 5_000} {'again ' * 20}", "c", "fr"),
    ]


def make_overlapping_rows(count: int, seed: int = 0) -> list[tuple]:
    """Return texts that overlap fully or partially at arbitrary offsets, with shuffled ids."""
    rng = random.Random(seed)
    texts = [make_random_text(seed, 80, 30)]
    while len(texts) < count:
        source_words = rng.choice(texts).split(" ")
        start = rng.randrange(len(source_words))
        parts = (
            make_random_text(rng.random(), rng.randrange(20), 30),
            " ".join(source_words[start : start + rng.randrange(8, 40)]),
            rng.choice(["", "é\n", "ab" * 40, "la " * 30])
            + make_random_text(rng.random(), 9, 30),
        )
        texts.append(rng.choice(texts) if rng.random() < 0.2 else " ".join(parts))
    return list(zip(rng.sample(range(10 * count), count), texts))


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
