WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 6) sizes(size)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 100
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM frequent WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
), scored AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN totals t ON t.lang = c.lang
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
