"""DuckDB SQL reference implementations of the exact corpus queries. Not optimised for scale."""

import string


def _terms(pattern: str) -> str:
    lowercase_sql = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"unnest(regexp_extract_all({lowercase_sql}, '{pattern}'))"


_LETTER_TERMS_SQL = _terms(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_ALPHANUMERIC_TERMS_SQL = _terms(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SOURCE_DIVERGENCE = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
),
words AS MATERIALIZED (SELECT doc, lang, source, {_LETTER_TERMS_SQL} AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS overall FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
counts AS (
    SELECT lang, source, term, overall, coalesce(own, 0) AS own
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own FROM words GROUP BY ALL) USING (lang, source, term)
),
shares AS MATERIALIZED (
    SELECT *,
        1 + 1000000000::HUGEINT * (own + 2) // sum(own + 2) OVER of_group AS p,
        1 + 1000000000::HUGEINT * (overall + 2) // sum(overall + 2) OVER of_group AS q
    FROM counts WINDOW of_group AS (PARTITION BY lang, source)
),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE own > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10"""

BENCHMARK_MATCHES = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_ALPHANUMERIC_TERMS_SQL} AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 100 - 90 + 90 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_ALPHANUMERIC_TERMS_SQL} AS term FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
