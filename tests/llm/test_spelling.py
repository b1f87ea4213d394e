"""Compare spelling variant groups with a brute-force pairwise reference."""

import random
from collections import Counter

import pytest

from postpulse.llm.spelling import count_vocabulary, group_variants, extract_words
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    deletions = (longer[:n] + longer[n + 1 :] for n in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def collect_variant_groups(spark, rows) -> list[tuple]:
    return sorted(
        map(
            tuple,
            group_variants(spark.createDataFrame(rows, VOCABULARY_SCHEMA)).collect(),
        )
    )


def test_groups_dense_vocabulary_with_skewed_prefix_and_long_words(
    spark, no_broadcasts
):
    rng = random.Random(0)
    words = ["".join(rng.choices("abé", k=rng.randrange(2, 8))) for _ in range(700)]
    words += [
        "hhhhhh" + "".join(rng.choices("abcdé😀", k=2 + n % 2)) for n in range(400)
    ]
    long_word = "".join(rng.choices("abé", k=3_000))
    words += [long_word, long_word[1:], long_word[:-1]]
    words += [
        f"{long_word[:700]}x{long_word[701:]}",
        f"{long_word[:1_500]}x{long_word[1_500:]}",
    ]
    counts = {word: rng.choice([2, 2, 19, 20, 200, 200, 2_000]) for word in words}
    expected = reference_spelling_groups(counts)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert collect_variant_groups(spark, list(counts.items())) == expected


def test_groups_known_spelling_variants(spark):
    rows = [
        ("receive", 150),
        ("receive", 50),
        ("recive", 20),
        ("recve", 2),
        ("deceive", 200),
    ]
    rows += [
        ("recieve", 3),
        ("eceive", 2),
        (None, 5),
        ("receives", None),
        ("receiver", 0),
        ("", 1),
    ]
    assert collect_variant_groups(spark, rows) == [
        ("", None, "", 1, 0, None),
        ("deceive", None, "deceive", 200, 2, None),
        ("eceive", "deceive", "deceive", 2, 2, 200),
        ("receive", None, "receive", 200, 3, None),
        ("recieve", None, "recieve", 3, 1, None),
        ("recive", "receive", "receive", 20, 3, 200),
        ("recve", "recive", "receive", 2, 1, 20),
    ]


def test_extract_words_handles_edge_case_rows(spark):
    duplicate_row = (
        9,
        "ÉCOLIERS Écoliers-écoliers,Spelling9spelling shorter a longenoughжlongenough",
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [*make_edge_case_rows(), duplicate_row, duplicate_row, (None, "x" * 5_000)],
        )
    )
    expected = {
        "Écoliers": 4,
        "écoliers": 2,
        "spelling": 4,
        "shorter": 2,
        "longenough": 4,
    }
    assert dict(count_vocabulary(extract_words(docs)).collect()) == {
        **expected,
        "x" * 5_000: 2,
    }
    long_word_counts = Counter(row.word for row in extract_words(docs, 9).collect())
    assert long_word_counts == {"longenough": 4, "x" * 5_000: 2}


def test_empty_input_returns_no_groups(spark):
    result_df = group_variants(count_vocabulary(extract_words(documents(spark, []))))
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result_df.collect() == []
    with pytest.raises(ValueError, match="circle"):
        group_variants(result_df, dominance=1)
