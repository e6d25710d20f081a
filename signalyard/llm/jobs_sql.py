"""DuckDB reference queries used by the tests to check the model-independent columns of :mod:`signalyard.llm.jobs`."""

from signalyard.plans.terms_sql import lower, build_query

_WORD = r"'[^\x20\x09-\x0D]+'"


def _words(text_expr: str) -> str:
    return f"""words AS (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place, len(listed) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD}) AS listed FROM documents))"""


def _word_ngram_sql(ngram_size: int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place {frame})"


NEAR_DUPLICATE_GROUPS = build_query(
    _words(lower("text")),
    f"""shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, {_word_ngram_sql(5)} AS shingle FROM words QUALIFY place <= greatest(n_words - 4, 1)))""",
    """links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*)))""",
    """reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))""",
    """SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id""",
)

URL_RULE_MATCHES = f"""
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM (
    SELECT page_id, {lower("regexp_extract(rest, '^[^/]*')")} AS host, regexp_extract(rest, '(?s)/.*') AS path
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^?#]*)', 1) AS rest FROM pages))
LEFT JOIN (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')) AS r(domain, prefix)
    ON (host = domain OR host LIKE '%.' || domain) AND path LIKE prefix || '%'
GROUP BY ALL"""

TEXT_STATISTICS = build_query(
    _words("text"),
    f"""repeats AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 8)) FROM (
        SELECT * FROM (SELECT *, {_word_ngram_sql(8)} AS run FROM words QUALIFY place <= n_words - 7)
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))""",
    f"""SELECT doc_id, len(regexp_extract_all(text, {_WORD})) AS n_words,
        length(text) - length(regexp_replace(text, {_WORD}, '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
    LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM repeats GROUP BY doc_id) USING (doc_id)""",
)

WORD_MODEL_SCORES = build_query(
    _words(lower("text")),
    # Words never contain a space, so a space is the end token. ``held_out`` lists the ids excluded from training.
    """tokens AS (
    SELECT *, count(*) FILTER (doc_id NOT IN (SELECT doc_id FROM held_out)) OVER (PARTITION BY word) AS seen
    FROM (SELECT doc_id, word FROM words UNION ALL SELECT doc_id, ' ' FROM documents))""",
    "vocabulary AS (SELECT DISTINCT word, seen FROM tokens WHERE seen > 0)",
    """SELECT doc_id, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known,
        (SELECT sum(seen) FROM vocabulary)::BIGINT AS train_tokens,
        sum(log10((seen + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM vocabulary))) AS base_score
    FROM tokens GROUP BY doc_id""",
)
