-- Bank codes given to more than one member, names sorted by bytes (DuckDB).
SELECT tenantid, count(*) AS members, list_sort(list_distinct(list(membername))) AS names
FROM banks GROUP BY tenantid HAVING count(*) > 1
