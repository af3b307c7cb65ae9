-- Cover art links that are both their release's and their URL's only cover link.
WITH cover AS (
  SELECT e.id, e.entity0, e.entity1, e.edits_pending
  FROM l_release_url e JOIN url u ON u.id = e.entity1 JOIN link l ON l.id = e.link
  JOIN link_type t ON t.id = l.link_type
  WHERE t.name = 'cover art link'
)
SELECT id AS link_id, entity0 AS release_id, entity1 AS url_id, edits_pending FROM cover
WHERE entity0 NOT IN (SELECT entity0 FROM cover GROUP BY entity0 HAVING count(*) > 1)
  AND entity1 NOT IN (SELECT entity1 FROM cover GROUP BY entity1 HAVING count(*) > 1)
