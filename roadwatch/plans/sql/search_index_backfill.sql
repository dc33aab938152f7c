SELECT * FROM ({search_documents})
UNION ALL BY NAME
SELECT * FROM ({search_documents_stream}) WHERE id NOT IN (SELECT id FROM ({search_documents}))
