-- The latest fetch of each URL.
SELECT url, status, content, timezone('UTC', fetched_at) AS fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM responses
) WHERE rn = 1
