-- Releases whose only non-licence link is an unshared amazon link.
WITH kinds AS (
  SELECT l.id AS link, t.name AS type_name FROM link l JOIN link_type t ON t.id = l.link_type
), busy AS (
  SELECT e.entity0 FROM l_release_url e JOIN kinds k ON k.link = e.link
  WHERE k.type_name <> 'license' GROUP BY e.entity0 HAVING count(*) > 1
), shared AS (
  SELECT entity1 FROM l_release_url GROUP BY entity1 HAVING count(*) > 1
), picked AS (
  SELECT r.gid AS mbid, u.url AS url, u.url AS source_url, e.id AS link_id,
         CAST(NULL AS BIGINT) AS rel
  FROM l_release_url e
  JOIN url u ON u.id = e.entity1
  JOIN releases r ON r.id = e.entity0
  JOIN link l ON l.id = e.link
  WHERE regexp_matches(u.url, 'amazon.cn') AND l.link_type = 77 AND e.edits_pending = 0
    AND EXISTS (SELECT 1 FROM release_meta rm
                WHERE rm.id = e.entity0 AND rm.cover_art_presence = 'absent')
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url, link_id) AS INTEGER) AS position
FROM picked
