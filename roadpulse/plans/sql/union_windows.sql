-- Per event id: elements carrying it across history responses and distinct responses returning it.
WITH elems AS (
  SELECT response_id, unnest(json_extract(body, '$.data[*]')) AS e
  FROM api_responses
  WHERE endpoint = 'history' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id') END AS id,
  count(*) AS copies, count(DISTINCT response_id) AS responses
FROM elems GROUP BY 1
