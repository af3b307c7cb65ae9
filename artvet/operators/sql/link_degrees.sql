-- Links per release and per URL: all, cover and non-licence.
WITH typed AS (
  SELECT e.entity0, e.entity1, t.name AS type_name
  FROM l_release_url e LEFT JOIN link l ON l.id = e.link LEFT JOIN link_type t ON t.id = l.link_type
)
SELECT 'release' AS side, entity0 AS id, count(*) AS all_links,
       CAST(count_if(type_name = 'cover art link') AS BIGINT) AS cover_links,
       CAST(count_if(type_name IS NOT NULL AND type_name <> 'license') AS BIGINT) AS non_license_links
FROM typed GROUP BY entity0
UNION ALL
SELECT 'url', entity1, count(*),
       CAST(count_if(type_name = 'cover art link') AS BIGINT),
       CAST(count_if(type_name IS NOT NULL AND type_name <> 'license') AS BIGINT)
FROM typed GROUP BY entity1
