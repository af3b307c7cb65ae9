-- Manifest lines split into their five tab-separated fields.
WITH t AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM manifest
), p AS (
  SELECT file, line_no, string_split(text, chr(9)) AS f FROM t WHERE text <> ''
)
SELECT file, line_no, f[1] AS mbid, f[2] AS url, f[3] AS types, f[4] AS comment, f[5] AS rel FROM p
