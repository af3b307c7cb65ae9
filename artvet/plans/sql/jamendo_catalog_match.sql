-- Free-download album links checked against label-433 catalogue numbers.
WITH links AS (
  SELECT e.id AS link_id, e.entity0 AS release_id,
         regexp_replace(u.url, '^http://www.jamendo.com/(album/|list/a)', '') AS catalog_key
  FROM l_release_url e JOIN url u ON u.id = e.entity1
  WHERE regexp_matches(u.url, '^http://www.jamendo.com/')
)
SELECT link_id, release_id, catalog_key,
       EXISTS (SELECT 1 FROM release_label rl WHERE rl.release = links.release_id
               AND rl.label = 433 AND rl.catalog_number = links.catalog_key) AS matched
FROM links
