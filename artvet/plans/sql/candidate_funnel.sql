-- Links surviving each selection stage: matched pattern and type, settled, exclusive, candidate.
WITH kinds AS (
  SELECT l.id AS link, t.name AS type_name FROM link l JOIN link_type t ON t.id = l.link_type
), cover AS (
  SELECT e.entity0, e.entity1 FROM l_release_url e
  JOIN kinds k ON k.link = e.link JOIN url u ON u.id = e.entity1
  WHERE k.type_name = 'cover art link'
), cover_busy AS (
  SELECT entity0 FROM cover GROUP BY entity0 HAVING count(*) > 1
), cover_shared AS (
  SELECT entity1 FROM cover GROUP BY entity1 HAVING count(*) > 1
), store_busy AS (
  SELECT e.entity0 FROM l_release_url e JOIN kinds k ON k.link = e.link
  WHERE k.type_name <> 'license' GROUP BY e.entity0 HAVING count(*) > 1
), store_shared AS (
  SELECT entity1 FROM l_release_url GROUP BY entity1 HAVING count(*) > 1
), edges AS (
  SELECT e.id, e.entity0, e.entity1, e.edits_pending, u.url, l.link_type, t.name
  FROM l_release_url e
  JOIN url u ON u.id = e.entity1
  JOIN releases r ON r.id = e.entity0
  JOIN link l ON l.id = e.link
  LEFT JOIN link_type t ON t.id = l.link_type
)
SELECT selection, CAST(matched AS BIGINT) AS matched, CAST(settled AS BIGINT) AS settled,
       CAST(exclusive AS BIGINT) AS exclusive, CAST(candidates AS BIGINT) AS candidates
FROM (
SELECT 'cdbaby' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM cover_busy)
           AND entity1 NOT IN (SELECT entity1 FROM cover_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
  )) AS candidates
FROM edges WHERE regexp_matches(url, '^http://cdbaby.com/') AND name = 'cover art link'
UNION ALL
SELECT 'liveweb' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM cover_busy)
           AND entity1 NOT IN (SELECT entity1 FROM cover_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
  SELECT r.gid AS mbid, regexp_replace(u.url, '^http://liveweb.archive.org/', '') AS url, u.url AS source_url, e.id AS link_id,
         e.id AS rel
  FROM l_release_url e
  JOIN url u ON u.id = e.entity1
  JOIN releases r ON r.id = e.entity0
  JOIN kinds k ON k.link = e.link
  WHERE regexp_matches(u.url, '^http://liveweb.archive.org/.*.jpg$') AND k.type_name = 'cover art link' AND e.edits_pending = 0
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url ASC, link_id) AS INTEGER) AS position
FROM picked
  )) AS candidates
FROM edges WHERE regexp_matches(url, '^http://liveweb.archive.org/.*.jpg$') AND name = 'cover art link'
UNION ALL
SELECT 'liveweb_proxied' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM cover_busy)
           AND entity1 NOT IN (SELECT entity1 FROM cover_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
         e.id AS rel
  FROM l_release_url e
  JOIN url u ON u.id = e.entity1
  JOIN releases r ON r.id = e.entity0
  JOIN kinds k ON k.link = e.link
  WHERE regexp_matches(u.url, '^http://liveweb.archive.org/.*.jpg$') AND k.type_name = 'cover art link' AND e.edits_pending = 0
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url ASC, link_id) AS INTEGER) AS position
FROM picked
  )) AS candidates
FROM edges WHERE regexp_matches(url, '^http://liveweb.archive.org/.*.jpg$') AND name = 'cover art link'
UNION ALL
SELECT 'web_archive' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM cover_busy)
           AND entity1 NOT IN (SELECT entity1 FROM cover_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
         e.id AS rel
  FROM l_release_url e
  JOIN url u ON u.id = e.entity1
  JOIN releases r ON r.id = e.entity0
  JOIN kinds k ON k.link = e.link
  WHERE regexp_matches(u.url, '(?i)^http://web.archive.org/web/.*.jpg$') AND k.type_name = 'cover art link' AND e.edits_pending = 0
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url DESC, link_id) AS INTEGER) AS position
FROM picked
  )) AS candidates
FROM edges WHERE regexp_matches(url, '(?i)^http://web.archive.org/web/.*.jpg$') AND name = 'cover art link'
UNION ALL
SELECT 'archive_companion' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM cover_busy)
           AND entity1 NOT IN (SELECT entity1 FROM cover_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
  )) AS candidates
FROM edges WHERE regexp_matches(url, '(?i)^http://(www.)?archive.org/download/.*.jpe?g$') AND name = 'cover art link'
UNION ALL
SELECT 'archive_no_music' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM cover_busy)
           AND entity1 NOT IN (SELECT entity1 FROM cover_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url DESC, link_id) AS INTEGER) AS position, last_updated
FROM picked
  )) AS candidates
FROM edges WHERE regexp_matches(url, '(?i)^http://(www.)?archive.org/download/.*.jpe?g$') AND name = 'cover art link'
UNION ALL
SELECT 'jamendo' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM store_busy)
           AND entity1 NOT IN (SELECT entity1 FROM store_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
  WHERE regexp_matches(u.url, '^http://www.jamendo.com/') AND EXISTS (SELECT 1 FROM link_type t WHERE t.id = l.link_type AND t.name = 'download for free') AND e.edits_pending = 0
    AND EXISTS (SELECT 1 FROM release_meta rm
                WHERE rm.id = e.entity0 AND rm.cover_art_presence = 'absent')
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
    AND EXISTS (SELECT 1 FROM medium m JOIN medium_format mf ON mf.id = m.format
                WHERE m.release = e.entity0 AND mf.name = 'Digital Media')
    AND EXISTS (SELECT 1 FROM release_label rl
                WHERE rl.release = e.entity0 AND rl.label = 433
                  AND rl.catalog_number = regexp_replace(u.url, '^http://www.jamendo.com/(album/|list/a)', ''))
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url, link_id) AS INTEGER) AS position
FROM picked
  )) AS candidates
FROM edges WHERE regexp_matches(url, '^http://www.jamendo.com/') AND name = 'download for free'
UNION ALL
SELECT 'beatport' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM store_busy)
           AND entity1 NOT IN (SELECT entity1 FROM store_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
  WHERE regexp_matches(u.url, '^http://www.beatport.com/') AND EXISTS (SELECT 1 FROM link_type t WHERE t.id = l.link_type AND t.name = 'purchase for download') AND e.edits_pending = 0
    AND EXISTS (SELECT 1 FROM release_meta rm
                WHERE rm.id = e.entity0 AND rm.cover_art_presence = 'absent')
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
    AND EXISTS (SELECT 1 FROM medium m JOIN medium_format mf ON mf.id = m.format
                WHERE m.release = e.entity0 AND mf.name = 'Digital Media')
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url, link_id) AS INTEGER) AS position
FROM picked
  )) AS candidates
FROM edges WHERE regexp_matches(url, '^http://www.beatport.com/') AND name = 'purchase for download'
UNION ALL
SELECT 'itunes' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM store_busy)
           AND entity1 NOT IN (SELECT entity1 FROM store_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
  WHERE regexp_matches(u.url, '^https?://itunes.apple.com/') AND EXISTS (SELECT 1 FROM link_type t WHERE t.id = l.link_type AND t.name = 'purchase for download') AND e.edits_pending = 0
    AND EXISTS (SELECT 1 FROM release_meta rm
                WHERE rm.id = e.entity0 AND rm.cover_art_presence = 'absent')
    AND e.entity0 NOT IN (SELECT entity0 FROM busy)
    AND e.entity1 NOT IN (SELECT entity1 FROM shared)
    AND EXISTS (SELECT 1 FROM medium m JOIN medium_format mf ON mf.id = m.format
                WHERE m.release = e.entity0 AND mf.name = 'Digital Media')
)
SELECT mbid, url, source_url, link_id, rel,
       CAST(row_number() OVER (ORDER BY source_url, link_id) AS INTEGER) AS position
FROM picked
  )) AS candidates
FROM edges WHERE regexp_matches(url, '^https?://itunes.apple.com/') AND name = 'purchase for download'
UNION ALL
SELECT 'amazon' AS selection,
  count(*) AS matched,
  count_if(edits_pending = 0) AS settled,
  count_if(edits_pending = 0 AND entity0 NOT IN (SELECT entity0 FROM store_busy)
           AND entity1 NOT IN (SELECT entity1 FROM store_shared)) AS exclusive,
  (SELECT count(*) FROM (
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
  )) AS candidates
FROM edges WHERE regexp_matches(url, 'amazon.cn') AND link_type = 77
)
