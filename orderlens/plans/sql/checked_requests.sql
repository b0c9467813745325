-- DuckDB's JSON allows NaN, Infinity and trailing commas, so these are looked for outside the strings.
WITH bodies AS (
    SELECT DISTINCT request_id, received_at,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{')
              AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'),
              payload, NULL) AS body
    FROM score_requests),
members AS (
    SELECT request_id, key, trim(value ->> '$', ' ') AS text FROM bodies, json_each(body)
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY id DESC) = 1),
numbers AS (
    SELECT request_id, map(list(key), list(number)) AS found
    FROM (SELECT *, try_cast(text AS DOUBLE) AS number FROM members)
    WHERE regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AND isfinite(number)
      AND (key NOT IN ('is_delayed', 'items_count') OR number = floor(number) AND try_cast(text AS BIGINT) IS NOT NULL)
    GROUP BY request_id),
judged AS (
    SELECT *, if(body IS NULL, ['body'], [name FOR name IN $feature_names IF found[name] IS NULL]) AS causes
    FROM bodies LEFT JOIN numbers USING (request_id))
SELECT request_id, received_at, causes, nullif(array_to_string(causes, ','), '') AS error,
       if(len(causes) = 0, [found[name] FOR name IN $feature_names], NULL) AS x
FROM judged
