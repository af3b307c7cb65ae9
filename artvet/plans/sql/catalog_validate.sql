-- Key and reference checks over the nine catalogue tables.
WITH keys AS (
  SELECT 'l_release_url' AS t, id AS k FROM l_release_url UNION ALL
  SELECT 'url', id FROM url UNION ALL SELECT 'releases', id FROM releases UNION ALL
  SELECT 'link', id FROM link UNION ALL SELECT 'link_type', id FROM link_type UNION ALL
  SELECT 'release_meta', id FROM release_meta UNION ALL SELECT 'medium', id FROM medium UNION ALL
  SELECT 'medium_format', id FROM medium_format UNION ALL
  SELECT 'release_label', id FROM release_label
), rep AS (
  SELECT t, CAST(coalesce(sum(n), 0) AS BIGINT) AS bad FROM (
    SELECT t, k, count(*) AS n FROM keys WHERE k IS NOT NULL GROUP BY t, k HAVING count(*) > 1)
  GROUP BY t
), tabs AS (SELECT DISTINCT t FROM keys)
SELECT tabs.t AS table_name, 'repeated_key' AS check_name, coalesce(rep.bad, 0) AS bad_rows
FROM tabs LEFT JOIN rep ON rep.t = tabs.t
UNION ALL
SELECT t, 'null_key', CAST(count_if(k IS NULL) AS BIGINT) FROM keys GROUP BY t
UNION ALL
SELECT 'l_release_url', 'unknown_release', count(*) FROM l_release_url e
  WHERE e.entity0 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM releases r WHERE r.id = e.entity0)
UNION ALL
SELECT 'l_release_url', 'unknown_url', count(*) FROM l_release_url e
  WHERE e.entity1 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM url u WHERE u.id = e.entity1)
UNION ALL
SELECT 'l_release_url', 'unknown_link', count(*) FROM l_release_url e
  WHERE e.link IS NOT NULL AND NOT EXISTS (SELECT 1 FROM link l WHERE l.id = e.link)
UNION ALL
SELECT 'link', 'unknown_link_type', count(*) FROM link l
  WHERE l.link_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM link_type t WHERE t.id = l.link_type)
UNION ALL
SELECT 'medium', 'unknown_release', count(*) FROM medium m
  WHERE m.release IS NOT NULL AND NOT EXISTS (SELECT 1 FROM releases r WHERE r.id = m.release)
UNION ALL
SELECT 'medium', 'unknown_format', count(*) FROM medium m
  WHERE m.format IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medium_format f WHERE f.id = m.format)
UNION ALL
SELECT 'release_meta', 'unknown_release', count(*) FROM release_meta rm
  WHERE rm.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM releases r WHERE r.id = rm.id)
UNION ALL
SELECT 'release_label', 'unknown_release', count(*) FROM release_label rl
  WHERE rl.release IS NOT NULL AND NOT EXISTS (SELECT 1 FROM releases r WHERE r.id = rl.release)
