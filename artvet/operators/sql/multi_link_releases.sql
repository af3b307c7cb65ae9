-- Releases with more than one link of a type other than licence.
SELECT e.entity0 AS release_id, count(*) AS links
FROM l_release_url e JOIN link l ON l.id = e.link JOIN link_type t ON t.id = l.link_type
WHERE t.name <> 'license'
GROUP BY e.entity0 HAVING count(*) > 1
