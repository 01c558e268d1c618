SELECT workspace_id, file_name, folder, upload_id
FROM {{store_uploads_stream}}
WHERE folder IN ('data/raw', 'data', '.') AND file_name LIKE '%.csv'
QUALIFY rank() OVER (PARTITION BY workspace_id ORDER BY list_position(['data/raw', 'data', '.'], folder)) = 1
