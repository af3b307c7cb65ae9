-- The CD Baby selection written as headerless tab-separated manifest lines.
SELECT CAST(position AS BIGINT) AS line_no,
       mbid || chr(9) || url || chr(9) || chr(9) || chr(9) || coalesce(CAST(rel AS VARCHAR), '') AS line
FROM (
WITH kinds AS (
  SELECT l.id AS link, t.name AS type_name FROM link l JOIN link_type t ON t.id = l.link_type
), cover AS (
  SELECT e.entity0, e.entity1 FROM l_release_url e
  JOIN kinds k ON k.link = e.link JOIN url u ON u.id = e.entity1
  WHERE k.type_name = 'cover art link'
), busy AS (
  SELECT entity0 FROM cover GROUP BY entity0 HAVING count(*) > 1
), shared AS (
  SELECT entity1 FROM cover GROUP BY entity1 HAVING count(*) > 1
), picked AS (
  SELECT r.gid AS mbid, regexp_replace(u.url, '(?s)http://cdbaby.com/cd/(.)(.)(.*)', 'http://images.cdbaby.name/\1/\2/\1\2\3.jpg') AS url, u.url AS source_url, e.id AS link_id,
         e.id AS rel
  FROM l_release_url e
  JOIN url u ON u.id = e.entity1
  JOIN releases r ON r.id = e.entity0
  JOIN kinds k ON k.link = e.link
  WHERE regexp_matches(u.url, '^http://cdbaby.com/') AND k.type_name = 'cover art link' AND e.edits_pending = 0
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url ASC, link_id) AS INTEGER) AS position
FROM picked
)
