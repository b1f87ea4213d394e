"""Tests for the toxicity lexicon. The insults and their obfuscations are synthetic test data."""

import random
from collections import Counter
from math import log

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from postpulse.llm import queries
from postpulse.llm.folding import normalize_text
from postpulse.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    ToxicityModel,
    normalize_and_pad,
    score_toxicity,
)
from postpulse.llm.toxicity_fitting import fit_toxicity_model
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"idiot*": 1.0, "trash": 0.5, "total trash": 2.0}, ["trash can*", "idiotype"]
)


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1D10T", "idiot"),
        ("іdіоt", "idiot"),
        ("ΙDΙΟΤ", "idiot"),
        ("ｉｄ𝐢ⓞt", "idiot"),
        ("ïd\u200bío\xadt", "idiot"),
        ("@tr@$h, @10ser!", "trash loser"),
    ],
)
def test_obfuscated_words_normalize_to_plain_form(disguised, plain):
    assert normalize_text(disguised) == normalize_text(plain)


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalize_text("455 $5, a55\n7") == "# # ass #"


def weights(lexicon: Lexicon, text: str) -> list[float]:
    return [
        hit.weight
        for hit in LexiconMatcher(lexicon).hits(normalize_and_pad(text.encode()))
    ]


def test_matcher_handles_terms_wildcards_and_exceptions():
    assert weights(LEXICON, "Trash trash! Idiotic, total\ntr4sh") == [
        0.5,
        0.5,
        1.0,
        2.0,
    ]
    assert weights(LEXICON, "trashed antiidiot, an idiotype, two trash-cans") == []


WORD_LIST_STRATEGY = st.lists(
    st.sampled_from(["a", "ab", "abc", "b", "ba"]), min_size=1, max_size=3
)
LEXICON_ENTRY_STRATEGY = st.builds(
    lambda words, suffix: " ".join(words) + suffix,
    WORD_LIST_STRATEGY,
    st.sampled_from(["", "*"]),
)


@given(
    st.sets(LEXICON_ENTRY_STRATEGY, max_size=5),
    st.sets(LEXICON_ENTRY_STRATEGY, max_size=3),
    st.lists(WORD_LIST_STRATEGY, max_size=5),
)
def test_automaton_matches_brute_force(terms, exceptions, phrases):
    words = [word for phrase in phrases for word in phrase]

    def find_spans(entry: str) -> list[tuple[int, int]]:
        size = len(entry.split())
        ngrams = [" ".join(words[n : n + size]) for n in range(len(words) - size + 1)]
        matches = [
            t == entry or (entry[-1] == "*" and t.startswith(entry[:-1]))
            for t in ngrams
        ]
        return [(n, n + size) for n, is_match in enumerate(matches) if is_match]

    term_spans, exception_spans = (
        {s for entry in entries for s in find_spans(entry)}
        for entries in (terms, exceptions)
    )
    expected = [
        (start, end)
        for start, end in sorted(term_spans)
        if not any(
            a <= start and end <= b
            for a, b in exception_spans | (term_spans - {(start, end)})
        )
    ]
    text = normalize_and_pad(" ".join(words).encode())
    hits = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0), exceptions)).hits(text)
    assert [
        (text[: hit.start].count(" "), text[: hit.end].count(" ")) for hit in hits
    ] == expected


def test_scoring_normalizes_by_length_and_handles_edge_case_rows(spark):
    short_text = f"{make_random_text(1, 48)} idiot idiot"
    long_text = f"{make_random_text(1, 99_948)} idiot idiot"
    rows = [(20, short_text), (20, short_text), (21, long_text), *make_edge_case_rows()]
    model = ToxicityModel(LEXICON, midpoint=0.01, steepness=1)
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model, 0.3
    ).collect()
    expected = [
        (2 / 3, 2, 1),
        (2 / 3, 2, 1),
        (2 / 1_002, 2, 0),
        *[(0, 0, 0)] * len(make_edge_case_rows()),
    ]
    assert [(r.score, r.hits, r.predicted) for r in actual] == list(
        map(pytest.approx, expected)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_fit_learns_terms_wildcards_and_exceptions(spark):
    rng, rows, labels = random.Random(0), [], []
    for n in range(900):
        words = make_random_text(n, 60, 300).split()
        if n % 5 == 0:
            insults = [
                "trash",
                f"dummk{make_random_text(n, 1)}",
                f"dummk{make_random_text(-n - 1, 1)}",
            ]
            for insult in insults:
                words.insert(rng.randrange(60), insult)
        elif n % 100 == 1:
            words.insert(rng.randrange(60), "trash can")
        rows.append((n, " ".join(words)))
        labels.append((n, int(n % 5 == 0)))
    labels = spark.createDataFrame(
        [*labels, labels[0], (None, 1), (1, None), (-1, 1)], LABEL_SCHEMA
    )
    docs = with_conflicting_columns(
        documents(spark, rows + [(2, None), (None, "trash")])
    )
    model = fit_toxicity_model(docs, labels, Lexicon({"fool": 3.0}), per_class=600)
    assert normalize_text("trash can") in model.lexicon.exceptions
    assert (
        fit_toxicity_model(docs.repartition(3), labels, Lexicon({"fool": 3.0}), 600)
        == model
    )

    suffixes = ["tr4sh Dummkopf trash", "trash can " * 3, "fool", ""]
    unseen_docs = documents(
        spark,
        [(0, f"{make_random_text(7_000, 60, 300)} {suffix}") for suffix in suffixes],
    )
    assert [row.predicted for row in score_toxicity(unseen_docs, model).collect()] == [
        1,
        0,
        1,
        0,
    ]


def create_labelled_documents(spark, texts: list[tuple[str, int]]):
    """Build the documents and labels DataFrames from (text, toxic) pairs."""
    labels_df = spark.createDataFrame(
        [(n, toxic) for n, (_, toxic) in enumerate(texts)], LABEL_SCHEMA
    )
    return documents(spark, [(n, text) for n, (text, _) in enumerate(texts)]), labels_df


def make_toxic_and_clean_texts() -> list[tuple[str, int]]:
    insults = ["scum", "dummkopf dummkerl", "scum dummkerl"]
    toxic_texts = [
        (f"{make_random_text(n, 40, 200)} {insults[n % 3]}", 1) for n in range(60)
    ]
    return toxic_texts + [
        (make_random_text(n, 40, 200) + " scum" * (n == 99), 0) for n in range(60, 400)
    ]


def test_fitted_terms_match_reference_counts(spark):
    texts = make_toxic_and_clean_texts()
    doc_freqs = (Counter(), Counter())
    for text, toxic in texts:
        for word in set(normalize_text(text).split()):
            doc_freqs[toxic].update(
                [word, *(f"{word[:n]}*" for n in range(4, min(len(word), 8) + 1))]
            )
    toxic_rate, expected = 60 / 400, {}
    for entry, toxic in doc_freqs[1].items():
        clean = doc_freqs[0][entry]
        cells = (toxic, toxic_rate), (clean, 1 - toxic_rate)
        g_statistic = 2 * sum(
            n * log(n / ((toxic + clean) * prior)) for n, prior in cells if n
        )
        baseline_count = (clean + 1) * toxic_rate / (1 - toxic_rate)
        if toxic >= 10 * baseline_count and g_statistic >= 15:
            expected[entry] = 1 - baseline_count / toxic
    assert {"scum", "dummk*", "dummkopf"} <= expected.keys()
    assert fit_toxicity_model(
        *create_labelled_documents(spark, texts)
    ).lexicon.terms == pytest.approx(expected)


def test_fit_prefers_longer_stem_when_shorter_adds_only_benign_words(spark):
    texts = [*make_toxic_and_clean_texts(), ("a crash test dummy", 0)]
    lexicon = fit_toxicity_model(*create_labelled_documents(spark, texts)).lexicon
    assert weights(lexicon, "Dummkopfs") and not weights(lexicon, "dummies")


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark, no_broadcasts):
    benign_words = [f"{a}{b}garden" for a in "bcdfghjk" for b in "mnpqrvwxyz"]
    near_duplicates = [
        [*benign_words[: n % 80], f"edit{n}", *benign_words[n % 80 + 1 :]]
        for n in range(150)
    ]
    duplicates = [
        (" ".join([*words, "scum"]), 1)
        for words in [*near_duplicates, *[benign_words] * 50]
    ]
    model = fit_toxicity_model(
        *create_labelled_documents(spark, make_toxic_and_clean_texts() + duplicates)
    )
    unseen_docs = documents(
        spark,
        [
            (1, " ".join(benign_words[::-1])),
            (2, f"{make_random_text(-1, 40, 200)} scum"),
        ],
    )
    assert [row.predicted for row in score_toxicity(unseen_docs, model).collect()] == [
        0,
        1,
    ]


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 1), (1, 0)]])
def test_insufficient_labels_leave_seed_lexicon_unchanged(spark, labels):
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert (
        fit_toxicity_model(
            documents(spark, make_edge_case_rows()), labels_df, LEXICON
        ).lexicon
        == LEXICON
    )


@pytest.mark.parametrize("terms", [{"idiot": 0.0}, {"!?": 1.0}])
def test_lexicon_rejects_invalid_terms(terms):
    with pytest.raises(ValueError):
        Lexicon(terms)


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    dataset = str(data_dir / "sf0.1")
    scores_df = queries.toxicity(spark, dataset).filter("held_out")
    labelled_df = scores_df.join(queries.read_labels(spark, dataset), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
