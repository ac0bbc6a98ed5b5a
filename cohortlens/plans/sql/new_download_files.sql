WITH d AS (SELECT DISTINCT ON (path, snapshot) * FROM download_listing)
SELECT path, size_bytes, modified_at FROM d WHERE snapshot = 2 AND NOT ends_with(path, '.crdownload')
 AND path NOT IN (SELECT path FROM d WHERE snapshot = 1)
