WITH {{documents}}
SELECT doc_id, label, text FROM documents
