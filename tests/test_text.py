import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from postpulse.functions import text as T
from tests.build import make_df

# Synthetic posts with realistic noise, as (raw text, expected cleaned text) pairs.
CLEANING_CASES = [
    ("Beli saham https://example.com/x ya", "Beli saham ya"),
    ("a http b HTTP://X", "a http b HTTP X"),
    ("a bit.ly/x bitXly/y b", "a b"),
    ("a bit\nly/x b", "a bitly x b"),
    ("a bithttp://x ly/y b", "a b"),
    ("a http://x\u00a0sisa", "a sisa"),
    ("investasi saham naik", "vestasi saham na"),
    ("beli sukuk", "beli suku"),
    ("beli sukuk https://example.com", "beli sukuk"),
    ("[link] saham", "saham"),
    ("saham 😀🚀 café", "saham caf"),
    ("reksa\n\ndana", "reksadana"),
    ("reksa-dana", "reksa dana"),
    ("#saham @teman_1 Rp1.000,50", "saham teman 1 Rp1 000 50"),
    ("a\\b", "a\\b"),
    ("a•b", "ab"),
    ("a\tb\r\nc", "a\tb\rc"),
    ("saham &amp; emas", "saham amp emas"),
    ("😀!!!", ""),
    (None, None),
]

FRAGMENTS = [
    "http",
    "bit.ly/",
    "bit",
    "ly/",
    "[link]",
    "a",
    "K",
    "é",
    "😀",
    "\u180e",
    "\u200b",
]
FRAGMENTS += [*string.punctuation, *" \t\n\r\x0b\x1c\x1f\x7f\x85\xa0\u2003\u2028\u3000"]
TEXT_LIST_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=50
)


def apply_to_texts(spark, function, texts):
    df = make_df(spark, [(text,) for text in texts], "text STRING")
    return [result for (result,) in df.select(function(col("text"))).collect()]


def remove_prefixed_words(text: str, matches_prefix, prefix_length: int) -> str:
    """Remove each matching prefix and the rest of its word, scanning character by character.

    A prefix is removed only when a non-whitespace character follows it.
    """
    output_chars, pos = [], 0
    while pos < len(text):
        end = pos + prefix_length
        if (
            end < len(text)
            and not text[end].isspace()
            and matches_prefix(text[pos:end])
        ):
            while end < len(text) and not text[end].isspace():
                end += 1
            pos = end
        else:
            output_chars.append(text[pos])
            pos += 1
    return "".join(output_chars)


def compute_expected_clean_text(text: str) -> str:
    text = remove_prefixed_words(text, lambda s: s == "http", 4)
    text = remove_prefixed_words(
        text, lambda s: s[:3] == "bit" and s[3] != "\n" and s[4:] == "ly/", 7
    )
    punctuation = set(string.punctuation) - {"\\"}
    ascii_chars = (
        " " if c in punctuation else c
        for c in text.strip("[]link")
        if c.isascii() and c != "\n"
    )
    return " ".join(filter(None, "".join(ascii_chars).split(" ")))


def test_clean_text_matches_known_cases(spark):
    raw_texts, expected = zip(*CLEANING_CASES)
    assert apply_to_texts(spark, T.clean_text, raw_texts) == list(expected)


def test_clean_text_can_keep_edge_characters_and_replace_newlines_with_spaces(spark):
    cleaned_texts = apply_to_texts(
        spark, lambda c: T.clean_text(c, "", " "), ["ini sukuk", "reksa\n\ndana"]
    )
    assert cleaned_texts == ["ini sukuk", "reksa dana"]


def test_clean_text_does_not_truncate_long_input(spark):
    assert apply_to_texts(spark, T.clean_text, ["a!" * 200_000 + "saham"]) == [
        "a " * 200_000 + "saham"
    ]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(texts=TEXT_LIST_STRATEGY)
def test_clean_text_matches_reference_implementation(spark, texts):
    assert apply_to_texts(spark, T.clean_text, texts) == [
        compute_expected_clean_text(text) for text in texts
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(texts=TEXT_LIST_STRATEGY)
def test_single_pass_separator_replacement_matches_two_passes(spark, texts):
    two_pass_results = apply_to_texts(
        spark, lambda c: T.squeeze_spaces(T.punctuation_to_space(c)), texts
    )
    assert apply_to_texts(spark, T.separators_to_space, texts) == two_pass_results


@pytest.mark.parametrize(
    "function, text, expected",
    [
        (T.strip_emoticons, "a😀🙏🚀é", "a🚀é"),
        (T.looks_like_repost, "RT @a: saham", True),
        (T.looks_like_repost, "smart @a", True),
        (T.looks_like_repost, "RT@a", False),
        (T.words, "Rp1.000 caféSaham", ["rp1", "000", "caf", "saham"]),
        (
            lambda c: T.extract_non_keyword_words(c, ["saham"]),
            "beli perSAHAMan Beli ya",
            ["beli", "ya"],
        ),
    ],
)
def test_individual_text_functions(spark, function, text, expected):
    assert apply_to_texts(spark, function, [text]) == [expected]
