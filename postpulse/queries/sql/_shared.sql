WITH RECURSIVE
keywords(keyword) AS (VALUES ('saham'), ('reksadana'), ('sukuk')),

facts AS (
    SELECT id, make_timestamp(epoch_us(post_facts.created_at)) AS created_at, user_name, tweet, language,
           make_timestamp(epoch_us(post_facts.created_at)) + INTERVAL 7 HOUR AS local_time,
           CAST(local_time AS DATE) AS date
    FROM post_facts
),
indexed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM search_docs
),
mentions AS (SELECT * FROM facts JOIN keywords ON contains(lower(tweet), keyword)),
dated_mentions AS (SELECT * FROM mentions WHERE date <> DATE '2022-12-28'),

-- Topic messages and lake writes, with the post that each holds if it is a JSON object.
payloads AS NOT MATERIALIZED (
    SELECT 'topic' AS source, arrival, try(decode(payload)) AS payload FROM topic_messages
    UNION ALL
    SELECT 'lake', arrival, payload FROM lake_records
),
objects AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS post
    FROM payloads
),

-- Every sighting of a post, wherever it was seen, with its time parsed and its text cleaned.
sighted AS NOT MATERIALIZED (
    SELECT source, arrival, post, post IS NOT NULL AS readable,
           TRY_CAST(post ->> '$.id' AS BIGINT) AS id, post ->> '$.id_str' AS id_str,
           post ->> '$.created_at' AS time_text, post ->> '$.user.screen_name' AS user_name,
           post ->> '$.full_text' AS full_text, post ->> '$.lang' AS lang
    FROM objects
    UNION ALL
    SELECT 'search', arrival, NULL, true, id, id_str, created_at, "user".screen_name, full_text, lang
    FROM raw_posts
),
sightings AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(time_text,
                    '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) '
                    || '\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4} \d{4}')
                THEN try_strptime(time_text[5:20] || time_text[27:30], '%b %d %H:%M:%S %Y')
           END AS clock,
           CASE WHEN time_text[21:25] = '+0000' THEN clock END AS instant,
           CAST(clock + INTERVAL 7 HOUR AS DATE) AS clock_date,
           contains(lower(full_text), 'rt @') AS flagged,
           coalesce(lang = 'in' AND NOT flagged, false) AS wanted,
           wanted AND instant IS NOT NULL AS curated,
           regexp_replace(
               regexp_replace(full_text, 'http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g'),
               'bit.ly/[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS unlinked,
           trim(regexp_replace(
               regexp_replace(trim(unlinked, '[]link'), '[^\x00-\x09\x0b-\x7f]', '', 'g'),
               '[^\x00-\x1f\x7f0-9A-Za-z\\]+', ' ', 'g'), ' ') AS tweet
    FROM sighted
),

fetches AS (
    SELECT s.*, r.feed, make_timestamp(epoch_us(r.fetched_at)) AS fetched_at,
           r."user".id AS author, r."user".followers_count, r."user".location,
           r.entities.hashtags, r.entities.user_mentions,
           r.in_reply_to_status_id, r.retweeted_id, r.retweet_count, r.favorite_count
    FROM sightings s JOIN raw_posts r USING (arrival) WHERE source = 'search'
),
posts AS (
    SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
),
post_mentions AS (SELECT * FROM posts JOIN keywords ON contains(lower(full_text), keyword)),
replies AS (
    SELECT p.id, q.id AS parent
    FROM posts p LEFT JOIN posts q ON q.id = p.in_reply_to_status_id AND q.id < p.id
),
threads(id, root_id, depth) AS (
    SELECT id, id, 0::BIGINT FROM replies WHERE parent IS NULL
    UNION ALL
    SELECT r.id, root_id, depth + 1 FROM replies r JOIN threads t ON r.parent = t.id
),
published AS (
    SELECT * FROM fetches WHERE regexp_matches(lower(full_text), 'saham|reksadana|sukuk')
    QUALIFY id IS DISTINCT FROM lag(id) OVER (PARTITION BY feed ORDER BY arrival)
),

messages AS (SELECT * FROM sightings WHERE source = 'topic'),
landed AS (
    SELECT * FROM messages WHERE id_str IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clock_date, id_str ORDER BY arrival DESC) = 1
),

lake_writes AS (
    SELECT s.* REPLACE (r.id_str AS id_str), r.local_date
    FROM sightings s JOIN lake_records r USING (arrival) WHERE source = 'lake'
),
records AS (
    SELECT *, count(*) OVER (PARTITION BY local_date, id_str) AS writes FROM lake_writes
    QUALIFY row_number() OVER (PARTITION BY local_date, id_str ORDER BY arrival DESC) = 1
),
yesterday AS (
    SELECT id, instant AS created_at, user_name, tweet, lang AS language FROM records
    WHERE curated AND local_date = DATE '2023-02-07'
)
