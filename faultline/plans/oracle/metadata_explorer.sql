SELECT incident_id, "timestamp", server_id, event_type,
  CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.error_code') END AS error_code,
  CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.stack_trace') END AS stack_trace,
  CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.request_id') END AS request_id
FROM raw WHERE upper(severity) = 'CRITICAL'
