"""Reference DuckDB queries for cross-checking the job results that can be expressed in SQL."""

# Expected records read back by ``jobs.archive_pages``, computed from the ``pages`` view.
ARCHIVED_PAGES_SQL = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original FROM pages
)
"""

# Expected fixed-pattern match counts for ``jobs.scan_secrets``, computed from the ``documents`` view.
SECRET_COUNTS_SQL = """
SELECT doc_id,
       len([hit FOR hit IN assigned IF len(hit) >= 12]) AS n_assign,
       len([hit FOR hit IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF len(hit) >= 18]) AS n_access,
       len([hit FOR hit IN regexp_extract_all(whole, '[0-9a-f]+') IF len(hit) >= 16]) AS n_hex
FROM (
    SELECT doc_id,
           coalesce(text, '') AS whole,
           regexp_extract_all(
               whole, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
           ) AS assigned
    FROM documents
)
"""
