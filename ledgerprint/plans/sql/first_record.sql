-- Second physical line of every trigger file.
WITH l AS (
  SELECT path, content,
         regexp_split_to_array(content, '\r\n|\r|\n') AS parts,
         CASE WHEN content = '' THEN 0
              WHEN regexp_matches(content, '[\r\n]$') THEN len(regexp_split_to_array(content, '\r\n|\r|\n')) - 1
              ELSE len(regexp_split_to_array(content, '\r\n|\r|\n')) END AS line_count
  FROM trigger_files
),
r AS (SELECT path, line_count, CASE WHEN line_count >= 2 THEN parts[2] END AS record FROM l)
SELECT path AS "PATH", record AS "RECORD", CAST(line_count AS INTEGER) AS "LINE_COUNT" FROM r
