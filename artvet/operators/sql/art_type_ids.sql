-- Artwork type ids of each manifest line, with the names that map to none.
WITH t AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM manifest
), p AS (
  SELECT file, line_no, string_split(text, chr(9))[3] AS types FROM t WHERE text <> ''
), pieces AS (
  SELECT file, line_no, types,
         CASE WHEN regexp_replace(types, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(types, ',+$', ''), ',') END AS l
  FROM p
)
SELECT file, line_no,
  CASE WHEN types IS NULL OR types IN ('', '0') THEN [1]
       WHEN types = 'None' THEN []::INTEGER[]
       ELSE list_transform(
              list_filter(l, lambda x: x IN ('Front', 'Back', 'Booklet', 'Medium', 'Obi', 'Spine',
                                        'Track', 'Other', 'Tray', 'Sticker')),
              lambda x: CASE x WHEN 'Front' THEN 1 WHEN 'Back' THEN 2 WHEN 'Booklet' THEN 3
                          WHEN 'Medium' THEN 4 WHEN 'Obi' THEN 5 WHEN 'Spine' THEN 6
                          WHEN 'Track' THEN 7 WHEN 'Other' THEN 8 WHEN 'Tray' THEN 9
                          WHEN 'Sticker' THEN 10 END)::INTEGER[] END AS type_ids,
  CASE WHEN types IS NULL OR types IN ('', '0', 'None') THEN []::VARCHAR[]
       ELSE list_filter(l, lambda x: x NOT IN ('Front', 'Back', 'Booklet', 'Medium', 'Obi', 'Spine',
                                          'Track', 'Other', 'Tray', 'Sticker')) END AS unknown_types
FROM pieces
