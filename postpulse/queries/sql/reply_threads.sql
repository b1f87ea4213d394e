SELECT id, root_id, depth, count(*) OVER (PARTITION BY root_id) AS thread_posts,
       count(DISTINCT author) OVER (PARTITION BY root_id) AS thread_people
FROM threads JOIN posts USING (id)
