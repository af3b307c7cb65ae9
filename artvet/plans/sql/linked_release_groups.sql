WITH RECURSIVE linked AS (
    SELECT DISTINCT l.entity0 AS release_id, u.url
    FROM l_release_url l
    JOIN url u ON u.id = l.entity1
    JOIN link k ON k.id = l.link
    JOIN link_type t ON t.id = k.link_type
    WHERE t.name <> 'license'
), reached AS (
    SELECT release_id, release_id AS other FROM linked
    UNION
    SELECT r.release_id, b.release_id
    FROM reached r
    JOIN linked a ON a.release_id = r.other
    JOIN linked b ON b.url = a.url
), grouped AS (
    SELECT release_id, min(other) AS group_id FROM reached GROUP BY release_id
), shared AS (
    SELECT min(release_id) AS release_id FROM linked GROUP BY url HAVING count(*) > 1
), sizes AS (
    SELECT group_id, count(*) AS releases FROM grouped GROUP BY group_id HAVING count(*) > 1
), urls AS (
    SELECT group_id, count(*) AS shared_urls FROM shared JOIN grouped USING (release_id) GROUP BY group_id
)
SELECT release_id, group_id, releases, shared_urls
FROM grouped JOIN sizes USING (group_id) JOIN urls USING (group_id)
