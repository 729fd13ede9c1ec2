"""DuckDB reference queries for the jobs that can be expressed in SQL. Some cover only a subset of the columns."""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, payload_bytes, payload_digest,
           if(revisit, 'revisit', 'response') AS record_type, if(revisit, last_copy, NULL) AS refers_to
    FROM (SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS last_copy,
                 payload_bytes >= 1000 AND page_id < last_copy AS revisit
          FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
                FROM pages))"""

WORD_COUNTS_SQL = r"""
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
          FROM documents)"""
