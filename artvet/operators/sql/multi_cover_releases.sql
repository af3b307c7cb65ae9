-- Releases with more than one cover art link.
SELECT e.entity0 AS release_id, count(*) AS cover_links
FROM l_release_url e JOIN url u ON u.id = e.entity1 JOIN link l ON l.id = e.link
JOIN link_type t ON t.id = l.link_type
WHERE t.name = 'cover art link'
GROUP BY e.entity0 HAVING count(*) > 1
