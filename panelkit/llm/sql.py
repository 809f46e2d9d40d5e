"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, words[place:place + 2] AS three
    FROM texts, unnest(range(1, len(words) - 1)) AS places(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM windows, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 10 * n_symbols <= 3 * n_words
        AND 10 * n_dup_lines <= 7 * len(lines)
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
        AND 2 * len(regexp_extract_all(body, '[\p{L}\p{M}]')) >= word_chars
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""

TEXT_NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), paths(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM paths JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM paths JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

VECTOR_NEAR_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.9
), paths(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM paths JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, min(reached) = vec_id AS kept
FROM paths GROUP BY vec_id
"""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, place, 5))::INT + 1, 1)
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM pieces, range(1, 6) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS p(place)
    GROUP BY ALL HAVING f >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), covered AS (
    SELECT part.lang, part.words
    FROM counts AS whole, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last), counts AS part
    WHERE part.lang = whole.lang AND part.words = whole.words[first:last]
        AND len(part.words) < len(whole.words) AND whole.f >= part.f
), scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l,
        tail.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (FROM counts ANTI JOIN covered USING (lang, words) JOIN totals USING (lang)) AS whole,
        range(1, 5) AS cuts(k), counts AS head, counts AS tail
    WHERE head.lang = whole.lang AND head.words = whole.words[:k]
        AND tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

REPEATED_PASSAGES = r"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), words AS (
    SELECT doc_id, place, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id
"""

SOURCE_DIVERGENCE = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), found AS (
    SELECT doc_id, lang, source, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS overall FROM found
    GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), counted AS (
    SELECT lang, source, term, overall, count(doc_id) AS own
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term) GROUP BY ALL
), priced AS (
    SELECT *, 1 + 1000000000::HUGEINT * (own + 5) // sum(own + 5) OVER whole AS p,
        1 + 1000000000::HUGEINT * (overall + 5) // sum(overall + 5) OVER whole AS q
    FROM counted WINDOW whole AS (PARTITION BY lang, source)
), valued AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM priced a JOIN priced b
        ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM priced WHERE own > 0 AND p > q
)
SELECT * REPLACE (value::BIGINT AS value),
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 50
"""
