"""DuckDB reference SQL for three text queries, used to validate the Spark jobs independently."""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(text: str) -> str:
    return rf"""
        SELECT doc_id, regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    """


ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT *, nullif(
            max(page_id) FILTER (strlen(payload) >= 1000) OVER (PARTITION BY payload), page_id
        ) AS refers_to
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
"""

NEAR_COPIES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start + 1:start + 5], ' ') AS shingle
        FROM (
            SELECT *, unnest(range(greatest(len(words) - 4, sign(len(words))))) AS start
            FROM ({_words_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")})
        )
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT here, there
        FROM (
            SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
    ), reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, there FROM reached JOIN links ON here = member
    )
    SELECT doc_id, n_shingles, min(member) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
    WITH texts AS ({_words_sql("text")}), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), repeats AS (
        SELECT doc_id, start
        FROM (
            SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS passage
            FROM placed
            WINDOW ahead AS (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
            )
            QUALIFY count(*) OVER ahead = 35
        )
        QUALIFY count(*) OVER (PARTITION BY passage) > 1
    ), removed AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeats
    ), kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM placed ANTI JOIN removed USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)
"""
