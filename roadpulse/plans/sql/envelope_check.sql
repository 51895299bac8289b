-- Whether each saved response is loadable: status, JSON object, envelope key, array value.
SELECT response_id, envelope_key, reason IS NULL AS ok, reason,
  CASE WHEN reason IS NULL THEN CAST(json_array_length(json_extract(body, '$.' || envelope_key)) AS INTEGER) END AS elements
FROM (
  SELECT response_id, body, envelope_key,
    CASE WHEN status <> 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
         WHEN NOT list_contains(json_keys(body), envelope_key) THEN 'missing_key'
         WHEN json_type(json_extract(body, '$.' || envelope_key)) <> 'ARRAY' THEN 'not_array'
    END AS reason
  FROM (SELECT *, CASE endpoint WHEN 'live' THEN 'list' WHEN 'history' THEN 'data' END AS envelope_key FROM api_responses)
)
