"""A small, low-cardinality dataset with many ties, nulls, duplicates and hot keys.

All data is synthetic, and some texts and payloads are deliberately malformed.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.build import BASE_ID, format_timestamp

NAMES = ["hot"] * 8 + [
    "ana",
    "Ana",
    "ana ",
    "",
    None,
    "budi",
    "\uff5a",
    "😀",
    *"cdefghij",
]
TEXT_FRAGMENTS = [
    *["saham", "SAHAM", "sahamnya", "reksadana", "Sukuk", "sukuk"] * 2,
    *["beli", "jual", "emas", "naik", "link", "[link]", "RT @ana:", "smart @x", "RT@a"],
    *["q.*", "5%"],
    *[
        "reksa\ndana",
        "reksa dana",
        "sa😀ham",
        "su\u212au\u212a",
        "café",
        "a\\b",
        "\t",
        "\r",
        "  ",
    ],
    *[
        "http://x.example/saham\u00a0sisa",
        "http",
        "bit.ly/a\u001cb",
        "bit ly/x",
        "&amp;",
        "\u2028",
    ],
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "Thu Feb 30 10:00:00 +0000 2023",
    "Tue Feb 07 24:00:00 +0000 2023",
    "Tue Feb  7 10:00:00 +0000 2023",
    "tue feb 07 10:00:00 +0000 2023",
    "Tue Feb 07 10:00:00 +0000 2023\n",
    "Tue Feb 07 16:59:59 -0000 2023",
    "Sun Feb 07 17:00:00 +0700 2023",
]
INVALID_PAYLOADS = [None, "", "{}", "null", "[]", '[{"id": 1}]', '{"id": 1} x']
INVALID_PAYLOADS += ['{"id": 1, "lang": "i', "<p>"]
TERMS = ["saham", "SAHAM", " saham ", "sahamnya", "sa", "a", "ham", "q.*", "5%"]
TERMS += ["a\\b", "beli saham"]
EXTRAS = [1.5, "1", True, [{"a": 1}], {"a": {"b": {"c": None}}}]
MIDNIGHTS = [
    datetime(2022, 12, 28, 17) + timedelta(days=d) for d in (0, 4, 7, 8, 15, 40, 41)
]
OFFSETS = [-3601, -1800, -6, -1, 0, 0, 1, 5, 6, 900, 1800, 3600, 3601, 7200, 7201]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def random_id():
        return BASE_ID + choice([0, rng.randrange(150), rng.randrange(150)])

    def random_timestamp():
        return choice(MIDNIGHTS) + timedelta(seconds=choice(OFFSETS))

    def random_text():
        return maybe_null(
            " ".join(rng.choices(TEXT_FRAGMENTS, k=choice([0, 1, 1, 2, 3, 6])))
        )

    def random_post(timestamp):
        post_id = random_id()
        user = {"id": maybe_null(rng.randrange(9)), "screen_name": choice(NAMES)}
        user["location"] = choice([None, "", " ", "Kota A", " kota a", "Kota B"])
        entities = {
            "hashtags": maybe_null(
                rng.choices(["A", "a", "", None, *"bcdefghijklm"], k=3)
            ),
            "user_mentions": maybe_null(
                rng.choices([*NAMES, "HOT"], k=choice([0, 0, 1, 2]))
            ),
        }
        return {
            "id": post_id,
            "id_str": maybe_null(str(post_id), 0.03),
            "created_at": (
                format_timestamp(timestamp)
                if rng.random() < 0.85
                else choice(TIMESTAMP_STRINGS)
            ),
            "user": maybe_null(
                {**user, "followers_count": maybe_null(rng.randrange(5))}
            ),
            "full_text": random_text(),
            "lang": choice(["in"] * 8 + ["IN", "id", "in ", None]),
            "entities": maybe_null(entities),
            "in_reply_to_status_id": choice(
                [None, random_id(), post_id - 1, post_id - 1, post_id, 5]
            ),
            "retweeted_id": maybe_null(random_id(), 0.7),
            "retweet_count": maybe_null(rng.randrange(3)),
            "favorite_count": maybe_null(rng.randrange(4), 0.3),
        }

    def random_payload(timestamp):
        if rng.random() < 0.1:
            return choice(INVALID_PAYLOADS)
        fields = {**random_post(timestamp), "extra": choice(EXTRAS)}
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.03
        }
        return json.dumps(
            sampled_fields, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        )

    def random_fact():
        return (
            maybe_null(random_id()),
            maybe_null(random_timestamp()),
            choice(NAMES),
            random_text(),
            maybe_null("in"),
        )

    results, messages, lake_records = [], [], []
    for arrival in range(500):
        timestamp = random_timestamp()
        fetched_at = timestamp + timedelta(
            seconds=choice(OFFSETS), microseconds=choice([0, 0, 1, -1])
        )
        results.append(
            {
                "arrival": arrival**2,
                "feed": choice([0, 0, 1, 7]),
                "fetched_at": fetched_at,
            }
        )
        results[-1].update(random_post(timestamp))
    for arrival in range(300):
        payload = random_payload(random_timestamp())
        encoded = None if payload is None else payload.encode()
        invalid_utf8 = b'{"id": 1, "lang": "\xff"}'
        messages.append(
            (
                arrival,
                choice([0, 1]),
                random_timestamp(),
                encoded if arrival % 50 else invalid_utf8,
            )
        )
    for arrival in range(300):
        timestamp = choice(MIDNIGHTS[-2:]) + timedelta(seconds=choice(OFFSETS))
        day = date(2023, 2, choice([6, 7, 7, 8]))
        lake_records.append(
            (
                arrival,
                0,
                timestamp + timedelta(microseconds=7),
                day,
                str(random_id()),
                random_payload(timestamp),
            )
        )

    facts = [random_fact() for _ in range(500)]
    unique_facts = [(BASE_ID + 1000 + n, *random_fact()[1:]) for n in range(40)]
    facts += rng.choices(facts, k=100) + unique_facts[:30] + unique_facts[:5]
    indexed_facts = (
        rng.choices(facts, k=100)
        + [random_fact() for _ in range(40)]
        + unique_facts[3:]
        + unique_facts[20:25]
    )
    keywords = ["saham", "sukuk", "Saham", None]
    tables = {
        "raw_posts": results,
        "topic_messages": messages,
        "lake_records": lake_records,
        "post_facts": facts,
        "search_docs": [(f"doc{n}", *row) for n, row in enumerate(indexed_facts)],
        "post_labels": [
            (random_id(), choice(["buy", "sell", None])) for _ in range(150)
        ],
        "watch_terms": [
            (n, choice(keywords), choice([*TERMS, "", None, "tiada"]))
            for n in range(40)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_null_tables() -> dict[str, list]:
    """Return a few rows per table with every nullable column set to null."""
    timestamp, indices = MIDNIGHTS[-1], range(3)
    return {
        "raw_posts": [(n, 0, timestamp, BASE_ID + n) for n in indices],
        "topic_messages": [(n, 0, timestamp) for n in indices],
        "lake_records": [(n, 0, timestamp, date(2023, 2, 7), "x") for n in indices],
        "post_facts": [() for _ in indices],
        "search_docs": [(f"doc{n}",) for n in indices],
        "post_labels": [(BASE_ID,)],
        "watch_terms": [(1,), (2, "saham", "saham")],
    }
