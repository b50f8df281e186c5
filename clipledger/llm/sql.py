"""Reference implementations of the corpus queries in plain DuckDB SQL over ``documents`` and ``embeddings``."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({_ASCII_LOWER_SQL.format("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
runs AS (
    SELECT lang, unnest([words[start + 1 : start + size] FOR start IN range(len(words) - size + 1)]) AS words
    FROM split, range(1, 6) AS sizes(size)
),
totals AS (SELECT lang, count(*) AS n FROM runs WHERE len(words) = 1 GROUP BY lang),
frequent AS (SELECT lang, words, count(*) AS a FROM runs GROUP BY lang, words HAVING a >= 100),
inside AS (
    SELECT lang, words[start:stop] AS words, a
    FROM frequent, range(1, 6) AS starts(start), range(1, 6) AS stops(stop)
    WHERE stop <= len(frequent.words) AND stop - start + 1 < len(frequent.words)
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM frequent ANTI JOIN inside USING (lang, words, a) JOIN totals USING (lang)
),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.a, head.a AS l, rest.a AS r, n,
           (1000::HUGEINT * cuts.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest
QUALIFY rank <= 2000
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS whole
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.whole, other.whole)]), 0)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
