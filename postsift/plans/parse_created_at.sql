WITH raw AS (
  SELECT created_at FROM export_rows UNION
  SELECT unnest(payload.data).created_at FROM api_pages)
SELECT created_at AS raw, {{PARSE_CREATED_AT}} AS parsed_at FROM raw WHERE created_at IS NOT NULL
