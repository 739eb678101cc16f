SELECT page, list_sort(list(DISTINCT username)) AS usernames FROM page_grants GROUP BY page
