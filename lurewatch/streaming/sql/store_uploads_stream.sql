SELECT workspace_id, folder, file_name, upload_id, uploaded_at, coalesce(strlen(csv_text), 0) AS n_bytes, csv_text
FROM upload_files
QUALIFY row_number() OVER (PARTITION BY workspace_id, folder, file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
