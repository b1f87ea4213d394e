WITH cleaned AS (
    SELECT full_text AS t0,
           regexp_replace(t0, 'http[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS t1,
           regexp_replace(t1, 'bit.ly/[^\pZ\t-\r\x1c-\x1f\x85]+', '', 'g') AS t2,
           trim(t2, '[]link') AS t3,
           regexp_replace(t3, '[\x{1F600}-\x{1F64F}]', '', 'g') AS t4,
           regexp_replace(t4, '[^\x00-\x7f]', '', 'g') AS t5,
           replace(t5, chr(10), '') AS t6,
           regexp_replace(t6, '[^\x00-\x20\x7f0-9A-Za-z\\]+', ' ', 'g') AS t7,
           regexp_replace(t7, ' +', ' ', 'g') AS t8,
           [t0, t1, t2, t3, t4, t5, t6, t7, t8, trim(t8, ' ')] AS texts
    FROM raw_posts WHERE full_text IS NOT NULL
),
steps(position, step) AS (
    VALUES (1, 'urls'), (2, 'short_links'), (3, 'edges'), (4, 'emoticons'), (5, 'non_ascii'),
           (6, 'line_feeds'), (7, 'punctuation'), (8, 'spaces'), (9, 'trim')
)
SELECT position, step,
       count(*) FILTER (texts[position] <> texts[position + 1]) AS changed,
       count(*) FILTER (texts[position] <> '' AND texts[position + 1] = '') AS emptied,
       coalesce(sum(length(texts[position])), 0)::BIGINT AS chars_in,
       coalesce(sum(length(texts[position + 1])), 0)::BIGINT AS chars_out
FROM steps LEFT JOIN cleaned ON true GROUP BY ALL
