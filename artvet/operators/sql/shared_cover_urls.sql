-- URLs that are the cover art link of more than one link row.
SELECT e.entity1 AS url_id, count(*) AS cover_links
FROM l_release_url e JOIN url u ON u.id = e.entity1 JOIN link l ON l.id = e.link
JOIN link_type t ON t.id = l.link_type
WHERE t.name = 'cover art link'
GROUP BY e.entity1 HAVING count(*) > 1
