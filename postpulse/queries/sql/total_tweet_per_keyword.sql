SELECT k.keyword, count(m.keyword) AS total
FROM keywords k LEFT JOIN mentions m USING (keyword) GROUP BY 1
