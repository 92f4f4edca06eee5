"""DuckDB statements of corpus jobs, over views named like the tables."""

#: The source audit, with every share of every kept term in every source written out.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), used AS (
    SELECT id, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM used GROUP BY lang, term HAVING count(DISTINCT id) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT s.lang, s.source, k.term, k.lang_n, count(u.term) AS n
    FROM sources s JOIN kept k ON k.lang = s.lang
    LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term
    GROUP BY ALL
), totals AS (
    SELECT *, sum(n) OVER (PARTITION BY lang, source) AS size, sum(lang_n) OVER (PARTITION BY lang, source) AS lang_size,
           count(*) OVER (PARTITION BY lang, source) AS terms
    FROM counts
), shares AS (
    SELECT lang, source, term, n, (1 + (1000000000 * (n + 5)::HUGEINT) // (size + 5 * terms)::HUGEINT)::BIGINT AS p,
           (1 + (1000000000 * (lang_n + 5)::HUGEINT) // (lang_size + 5 * terms)::HUGEINT)::BIGINT AS q
    FROM totals
), distances AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(p.p - r.p)), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares r ON r.lang = b.lang AND r.source = b.source AND r.term = p.term
    GROUP BY ALL
), everything AS (
    SELECT lang, source, 'pair' AS part, item, value FROM distances
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM everything
QUALIFY part = 'pair' OR rank <= 50
"""
