"""DuckDB reference SQL for the SQL-expressible parts of the corpus queries, run against the input tables."""

# The counts and base rules of ``queries.quality_verdicts``, excluding the fitted models' predictions.
BASE_STATISTICS_SQL = r"""
    WITH cut AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM cut),
    windows AS (
        SELECT doc_id, start,
               list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM numbered),
    repeats AS (
        SELECT doc_id, count(DISTINCT start + step) AS n
        FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
             range(5) AS steps(step)
        GROUP BY doc_id),
    copied_lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM cut)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(copied_lines.n, 0) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM cut LEFT JOIN repeats USING (doc_id) LEFT JOIN copied_lines USING (doc_id)"""

SIMILAR_DOCUMENTS_SQL = r"""
    WITH RECURSIVE cut AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start FROM cut),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
        FROM numbered WINDOW own AS (PARTITION BY doc_id ORDER BY start) QUALIFY start <= greatest(n - 3, 0)),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
        WHERE 10 * least(a.n, b.n) >= 9 * greatest(a.n, b.n)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id,
           count(*) OVER (PARTITION BY min(other)) AS component_size
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

TOP_COLLOCATIONS_SQL = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') AS words
        FROM documents),
    starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS start FROM pieces),
    counts AS (
        SELECT lang, words[start:start + width - 1] AS words, count(*) AS f
        FROM starts, range(1, 4) AS widths(width) WHERE start + width - 1 <= len(starts.words) GROUP BY ALL),
    totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
    candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
    held AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3),
    cuts AS (
        SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
        WHERE NOT EXISTS (FROM held h WHERE h.lang = c.lang AND h.words = c.words AND 100 * h.a >= 50 * c.a)),
    scored AS (
        SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
               CAST(CAST(a AS HUGEINT) * a * 1000000 // (CAST(head.f AS HUGEINT) * tail.f) AS BIGINT) AS score
        FROM cuts c
        JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
        JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000"""

INFILLED_DOCUMENTS_SQL = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
               len(lines) AS n,
               [CAST('0x' || substr(sha256('7:' || doc_id), start, 8) AS BIGINT) FOR start IN [1, 9, 17, 25]] AS h
        FROM documents),
    cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               coalesce(array_to_string(lines[1:low], ''), '') AS head,
               coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
               coalesce(array_to_string(lines[high + 1:], ''), '') AS tail,
               CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                    WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT doc_id, n, form, IF(form = 'plain', NULL, length(head)) AS prefix_chars,
           IF(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                            WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM cut"""
