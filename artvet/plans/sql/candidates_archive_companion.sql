-- Releases with one unshared cover art link whose URL matches the archive_companion pattern.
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
  SELECT r.gid AS mbid, u.url AS url, u.url AS source_url, e.id AS link_id,
         e.id AS rel, timezone('UTC', e.last_updated) AS last_updated
  FROM l_release_url e
  JOIN url u ON u.id = e.entity1
  JOIN releases r ON r.id = e.entity0
  JOIN kinds k ON k.link = e.link
  WHERE regexp_matches(u.url, '(?i)^http://(www.)?archive.org/download/.*.jpe?g$') AND k.type_name = 'cover art link' AND e.edits_pending = 0
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
    AND EXISTS (SELECT 1 FROM medium m JOIN medium_format mf ON mf.id = m.format
                WHERE m.release = e.entity0 AND mf.name = 'Digital Media')
    AND EXISTS (SELECT 1 FROM l_release_url e2
                JOIN kinds k2 ON k2.link = e2.link JOIN url u2 ON u2.id = e2.entity1
                WHERE e2.entity0 = e.entity0
                  AND k2.type_name IN ('download for free', 'creative commons licensed download')
                  AND regexp_replace(u2.url, '(?s)http://archive.org/', 'http://www.archive.org/')
                      = regexp_replace(u.url, '(?s)http://www.archive.org/download/([^/]+)/.*',
                                       'http://www.archive.org/details/\1'))
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url ASC, link_id) AS INTEGER) AS position, last_updated
FROM picked
