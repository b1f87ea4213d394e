SELECT hour(local_time) AS hour, keyword, count(*) AS total FROM dated_mentions GROUP BY 1, 2
