-- Releases whose catalogue flag says they have no cover art.
SELECT r.id AS release_id, r.gid AS mbid
FROM releases r JOIN release_meta rm ON rm.id = r.id
WHERE rm.cover_art_presence = 'absent'
