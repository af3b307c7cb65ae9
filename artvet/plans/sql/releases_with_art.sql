-- Images and front images already held per release mbid.
SELECT mbid, count(DISTINCT id) AS images,
       count(DISTINCT CASE WHEN is_front THEN id END) AS fronts
FROM existing_art GROUP BY mbid
