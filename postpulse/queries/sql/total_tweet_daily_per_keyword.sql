SELECT date, keyword, count(*) AS total FROM dated_mentions GROUP BY 1, 2
