"""Schemas for each pipeline stage, from the search feed to the fact table."""

POST = (
    "id BIGINT, id_str STRING, created_at STRING, "
    "user STRUCT<id: BIGINT, screen_name: STRING, followers_count: BIGINT, location: STRING>, "
    "full_text STRING, lang STRING, "
    "entities STRUCT<hashtags: ARRAY<STRING>, user_mentions: ARRAY<STRING>>, "
    "in_reply_to_status_id BIGINT, retweeted_id BIGINT, retweeted_user STRING, "
    "retweet_count BIGINT, favorite_count BIGINT"
)

# The JSON post fields used by landing and curation. The parser skips all other fields.
POST_CORE = (
    "id BIGINT, id_str STRING, created_at STRING, user STRUCT<screen_name: STRING>, "
    "full_text STRING, lang STRING"
)

FETCH_COLUMNS = ("arrival", "feed", "fetched_at")
SEARCH_RESULT = f"arrival BIGINT, feed BIGINT, fetched_at TIMESTAMP, {POST}"

MESSAGE = "arrival BIGINT, feed BIGINT, received_at TIMESTAMP, payload BINARY"

LAKE_RECORD = (
    "arrival BIGINT, feed BIGINT, landed_at TIMESTAMP, local_date DATE, id_str STRING, "
    "payload STRING"
)

FACT_COLUMNS = ("id", "created_at", "user_name", "tweet", "language")
FACT = (
    "id BIGINT, created_at TIMESTAMP, user_name STRING, tweet STRING, language STRING"
)

SEARCH_DOCUMENT = f"doc_id STRING, {FACT}"

POST_LABEL = "id BIGINT, intent STRING"

WATCH_TERM = "term_id BIGINT, keyword STRING, term STRING"
