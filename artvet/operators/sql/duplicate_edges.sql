-- The same release, URL and link type linked more than once.
SELECT e.entity0 AS release_id, e.entity1 AS url_id, l.link_type AS link_type_id,
       count(*) AS links, list_sort(list(e.id)) AS link_ids
FROM l_release_url e JOIN link l ON l.id = e.link
GROUP BY e.entity0, e.entity1, l.link_type HAVING count(*) > 1
