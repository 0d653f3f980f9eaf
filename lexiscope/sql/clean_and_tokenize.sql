WITH {{documents}}
SELECT doc_id, label, word FROM clean_tokens
