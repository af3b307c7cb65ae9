-- Catalogue URLs tagged with each provider pattern they match.
WITH pats(selection, pattern) AS (VALUES
  ('cdbaby', '^http://cdbaby.com/'),
  ('liveweb', '^http://liveweb.archive.org/.*.jpg$'),
  ('web_archive', '(?i)^http://web.archive.org/web/.*.jpg$'),
  ('archive', '(?i)^http://(www.)?archive.org/download/.*.jpe?g$'),
  ('jamendo', '^http://www.jamendo.com/'),
  ('beatport', '^http://www.beatport.com/'),
  ('itunes', '^https?://itunes.apple.com/'),
  ('amazon', 'amazon.cn'))
SELECT u.id AS url_id, p.selection FROM url u, pats p WHERE regexp_matches(u.url, p.pattern)
