-- Releases whose art flag disagrees with the existing-art snapshot.
WITH art AS (
  SELECT mbid, count(DISTINCT id) AS images, count(DISTINCT CASE WHEN is_front THEN id END) AS fronts
  FROM existing_art GROUP BY mbid
)
SELECT r.id AS release_id, r.gid AS mbid, rm.cover_art_presence,
       coalesce(a.images, 0) AS images, coalesce(a.fronts, 0) AS fronts
FROM releases r JOIN release_meta rm ON rm.id = r.id LEFT JOIN art a ON a.mbid = r.gid
WHERE (rm.cover_art_presence = 'absent' AND coalesce(a.images, 0) > 0)
   OR (rm.cover_art_presence = 'present' AND a.mbid IS NULL)
