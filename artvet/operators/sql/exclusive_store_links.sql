-- Non-licence links whose release has no other such link and whose URL has no other link.
WITH typed AS (
  SELECT e.id, e.entity0, e.entity1, e.edits_pending, t.name AS link_type
  FROM l_release_url e JOIN link l ON l.id = e.link JOIN link_type t ON t.id = l.link_type
  WHERE t.name <> 'license'
)
SELECT id AS link_id, entity0 AS release_id, entity1 AS url_id, link_type, edits_pending FROM typed
WHERE entity0 NOT IN (SELECT entity0 FROM typed GROUP BY entity0 HAVING count(*) > 1)
  AND entity1 NOT IN (SELECT entity1 FROM l_release_url GROUP BY entity1 HAVING count(*) > 1)
