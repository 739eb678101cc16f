SELECT id, count(*) AS copies FROM attempts GROUP BY id HAVING count(*) >= 2
