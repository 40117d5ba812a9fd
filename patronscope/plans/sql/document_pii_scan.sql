-- e-mail and phone-like matches inside document text, counted left to right
SELECT doc_id,
  CAST(coalesce(len(regexp_extract_all(text, '[^@\s]+@[^@\s]+\.[^@\s]+')), 0) AS BIGINT) AS n_emails,
  CAST(coalesce(len(regexp_extract_all(text, '\+?\d[\d\-\s()]{7,}')), 0) AS BIGINT) AS n_phones,
  coalesce(len(regexp_extract_all(text, '[^@\s]+@[^@\s]+\.[^@\s]+')), 0) + coalesce(len(regexp_extract_all(text, '\+?\d[\d\-\s()]{7,}')), 0) > 0 AS has_pii
FROM documents
