-- The message is shown as DuckDB writes it; its field order and escaping are free.
SELECT p.arrival, p.feed, p.id, time_text AS created_at, user_name, p.full_text, p.lang,
       CAST(to_json(struct_pack(
           r.id, r.id_str, r.created_at, r."user", r.full_text, r.lang, r.entities,
           r.in_reply_to_status_id, r.retweeted_id, r.retweeted_user, r.retweet_count, r.favorite_count
       )) AS VARCHAR) AS message
FROM published p JOIN raw_posts r USING (arrival)
