SELECT source_table, row_id, label
FROM (
    SELECT source_table, row_id, unnest([
        CASE WHEN regexp_matches(text, '/subscriptions/[0-9a-fA-F-]{20,}') THEN 'subscription_id' END,
        CASE WHEN regexp_matches(text, '\bdapi[a-zA-Z0-9]{20,}\b') THEN 'access_token' END,
        CASE WHEN regexp_matches(text, '[?&]sig=[^\s''"]+', 'i') THEN 'storage_signature' END,
        CASE WHEN regexp_matches(text, 'AZURE_CLIENT_SECRET\s*=\s*[^<\s]', 'i') THEN 'client_secret' END,
        CASE WHEN regexp_matches(text, 'token\s*=\s*"[0-9a-f]{16,}', 'i') THEN 'token_assignment' END]) AS label
    FROM (
        SELECT 'landing_lines' AS source_table, record_id AS row_id, line AS text
        FROM landing_lines
        WHERE NOT (entity = 'products' AND batch_no = 1)
        UNION ALL
        SELECT 'documents', doc_id, text FROM documents))
WHERE label IS NOT NULL
