"""Reference SQL (DuckDB dialect) for the encryption jobs whose results follow from the
AES-ECB laws alone (DuckDB has no AES): sizes of PKCS#7-padded ciphertexts."""

DOCUMENT_ENCRYPTION_SIZES = """
SELECT doc_id,
       CAST(octet_length(encode(text)) AS BIGINT) AS plain_bytes,
       CAST(16 * (octet_length(encode(text)) // 16 + 1) AS BIGINT) AS cipher_bytes,
       CASE WHEN text IS NOT NULL THEN TRUE END AS roundtrip_ok
FROM documents
"""
