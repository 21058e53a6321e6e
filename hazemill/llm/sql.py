"""Brute-force DuckDB SQL reference implementations of the corpus queries, for small tables.

The queries assume that ids are unique and that sources are plain names rather than URLs.
"""

from hazemill.llm.columns import WORD_PATTERN

_TEXTS = f"""(
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents)"""


def _windows(width: int) -> str:
    """Build a subquery of ``width``-word n-grams and their positions; a shorter text is one n-gram."""
    return f"""(
        SELECT doc_id, place, string_agg(word, ' ') OVER (
                   PARTITION BY doc_id ORDER BY place
                   ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
        FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place FROM {_TEXTS})
        QUALIFY place <= greatest(size - {width - 1}, 1))"""


def _connected_components_sql(ids_sql: str, links_sql: str) -> str:
    """Build a subquery of each ``id``, its ``n_links`` and the ``least_id`` reachable via a -> b links."""
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED ({links_sql}),
        reached(id, other) AS (
            SELECT id, id FROM ({ids_sql}) UNION SELECT id, b FROM reached JOIN links ON a = other)
        SELECT id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(other) AS least_id
        FROM reached GROUP BY id)"""


HOST_QUALITY_RULES = f"""
    WITH repeated AS (
        SELECT doc_id, place FROM {_windows(3)}
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step)
        GROUP BY doc_id),
    checked AS (
        SELECT doc_id, nullif(lower(source), '') AS host,
               [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines,
               len(words) AS n_words,
               coalesce(length(array_to_string(words, '')), 0) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n, 0) AS n_repeat_words,
               concat_ws(',',
                   if(n_words < 50, 'too_short', NULL),
                   if(2 * n_repeat_words > n_words, 'repetitive', NULL),
                   if(2 * n_dup_lines > len(lines), 'duplicate_lines', NULL),
                   if(10 * n_symbols > word_chars, 'symbols', NULL),
                   if(word_chars BETWEEN 2 * n_words AND 15 * n_words, NULL, 'word_length')
               ) AS failed_rules
        FROM {_TEXTS} LEFT JOIN covered USING (doc_id)),
    hosts AS (
        SELECT host, count(*) AS size, avg((failed_rules != '')::INT) AS rate
        FROM checked WHERE host IS NOT NULL GROUP BY host),
    prior AS (
        SELECT avg(rate) AS mean, avg(1 / size) AS noise,
               (var_pop(rate) / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
               if(mean > 0 AND mean < 1 AND noise < 1,
                  greatest(1 / greatest(correlation, 1 / 1001) - 1, 2), 2) AS strength
        FROM hosts)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           failed_rules = '' AND (shrunk > 0.5) IS NOT TRUE AS kept, failed_rules, host,
           shrunk AS host_failure_rate, (shrunk > 0.5) IS TRUE AS host_rejected
    FROM checked LEFT JOIN (
        SELECT host, (rate * size + mean * strength) / (size + strength) AS shrunk FROM hosts, prior
    ) USING (host)"""

# The part of ``source_mix`` that does not depend on sampling. Among all candidates for the number of
# capped sources, the correct one maximizes the words per unit of weight for the uncapped sources.
SOURCE_TARGETS = f"""
    WITH sizes AS (SELECT doc_id, source, len(words) AS size FROM {_TEXTS}),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sizes GROUP BY source),
    guesses AS (
        SELECT (3 * sum(source_size) OVER uncapped - 2 * sum(source_size) OVER ())
                   / sum(weight) OVER uncapped AS words_per_weight
        FROM sources WINDOW uncapped AS (ORDER BY source_size / weight DESC))
    SELECT doc_id, size, source_size,
           least(3 * source_size, weight * (SELECT max(words_per_weight) FROM guesses)) AS target
    FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""

# The word model of ``lattice_scores``. Requires a ``held_out_ids`` table, as DuckDB has no CRC-32.
# A space serves as the end-of-sequence token because it can never be a word.
WORD_MODEL_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
               translate(unnest(list_append(words, ' ')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
        FROM {_TEXTS}),
    counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
           sum(log10((coalesce(uses, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens"""

_SIMILAR_TEXTS = f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, run FROM {_windows(5)}))
    SELECT x.doc_id AS a, y.doc_id AS b FROM sets x JOIN sets y USING (run) WHERE a != b
    GROUP BY a, b, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))"""

SHINGLE_CLASSES = f"""
    SELECT id AS doc_id, least_id AS class_id, n_links, id = least_id AS kept
    FROM {_connected_components_sql("SELECT doc_id AS id FROM documents", _SIMILAR_TEXTS)}"""

_SIMILAR_VECTORS = """
    WITH usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS size FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = size
          AND len([x FOR x IN embedding IF x != 0]) > 0)
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label, size)
    WHERE a != b AND list_cosine_similarity(x.vector, y.vector) >= 0.98"""

# The expected output of ``embedding_near_copies`` at perfect recall.
VECTOR_COMPONENTS = f"""
    SELECT id AS vec_id, n_links, least_id AS component_id, id = least_id AS kept
    FROM {_connected_components_sql("SELECT vec_id AS id FROM embeddings", _SIMILAR_VECTORS)}"""
