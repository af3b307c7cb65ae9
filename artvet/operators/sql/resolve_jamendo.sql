-- Cover image URLs built from free-download album page numbers (nothing is fetched).
WITH t AS (
  SELECT regexp_replace(line, '\r$', '') AS text FROM manifest
), urls AS (
  SELECT DISTINCT string_split(text, chr(9))[2] AS url FROM t WHERE text <> ''
), routed AS (
  SELECT url,
         regexp_extract(url, '^http://www\.jamendo\.com/(?:album/|list/a)(([0-9]{0,3})([0-9]{3}))$', 1) AS n,
         regexp_extract(url, '^http://www\.jamendo\.com/(?:album/|list/a)(([0-9]{0,3})([0-9]{3}))$', 2) AS shard
  FROM urls
  WHERE regexp_matches(url, '^http://www\.jamendo\.com/(?:album/|list/a)(([0-9]{0,3})([0-9]{3}))$')
    AND NOT regexp_matches(url, '^http://magnatune.com/artists/albums/([0-9a-z-]+)/$')
)
SELECT url, CAST(NULL AS VARCHAR) AS lookup_url,
       'http://imgjam.com/albums/s' || CASE WHEN shard = '' THEN '0' ELSE shard END || '/' || n
         || '/covers/1.0.jpg' AS image_url,
       'ok' AS status
FROM routed
