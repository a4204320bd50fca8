"""DuckDB versions of the corpus queries expressible in SQL. They compare words, whereas the operators compare hashes."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

REPEATED_PASSAGES = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    judged AS (SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM windows),
    covered AS (
        SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

_LOWER_CASE_WORDS = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE texts AS ({_LOWER_CASE_WORDS}),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER ahead = 5),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    pairs AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
              WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
    reached AS (SELECT doc_id, doc_id AS member FROM documents
                UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
    SELECT doc_id, size AS n_shingles, min(member) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

LANGUAGE_MODEL_SCORES = f"""
    WITH texts AS ({_LOWER_CASE_WORDS}),
    words AS (SELECT doc_id, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM texts),
    ngrams AS (
        SELECT *, lag(one) OVER reading || ' ' || one AS two,
               lag(one, 2) OVER reading || ' ' || lag(one) OVER reading || ' ' || one AS three
        FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
    elsewhere AS (
        SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
               count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS ones,
               count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS twos,
               count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS threes
        FROM ngrams),
    scores AS (
        SELECT doc_id, ones, log10(CASE
            WHEN threes > 0 THEN threes / lag(twos) OVER reading
            WHEN twos > 0 THEN pow(0.4, least(place, 3) - 2) * twos / lag(ones) OVER reading
            ELSE pow(0.4, least(place, 3) - 1) * greatest(ones, 0.4) / greatest(total, 1) END) AS score
        FROM elsewhere WINDOW reading AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(score) AS n_words, count(*) FILTER (ones = 0) AS n_unknown,
           coalesce(sum(score), 0) AS log10_score, pow(10, -avg(score)) AS perplexity
    FROM texts LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""
