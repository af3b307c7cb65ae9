-- Releases with at least one digital medium, and how many.
SELECT r.id AS release_id, count(*) AS media
FROM releases r JOIN medium m ON m.release = r.id JOIN medium_format mf ON mf.id = m.format
WHERE mf.name = 'Digital Media'
GROUP BY r.id
