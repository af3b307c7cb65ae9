-- Every link with its URL text, release gid and link type.
SELECT e.id AS link_id, e.entity0 AS release_id, r.gid AS mbid, e.entity1 AS url_id, u.url,
       t.id AS link_type_id, t.name AS link_type, e.edits_pending,
       timezone('UTC', e.last_updated) AS last_updated
FROM l_release_url e
JOIN url u ON u.id = e.entity1
JOIN releases r ON r.id = e.entity0
JOIN link l ON l.id = e.link
JOIN link_type t ON t.id = l.link_type
