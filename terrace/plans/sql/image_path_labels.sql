SELECT path, modification_time, length,
       lower(coalesce(nullif(regexp_extract(path, '/[0-9]+-([^/]+?)( \([0-9]+\))?\.[^./]+$', 1), ''), nullif(regexp_extract(path, '/([^/0-9][^/]*)/[^/]+\.png$', 1), ''))) AS class_label,
       regexp_extract(path, '[^/]*$') AS file_name
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, length DESC) AS rn FROM accident_images) WHERE rn = 1
