-- URLs linked by more than one link row of any type.
SELECT entity1 AS url_id, count(*) AS links FROM l_release_url GROUP BY entity1 HAVING count(*) > 1
