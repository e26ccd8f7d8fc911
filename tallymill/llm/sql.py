"""DuckDB reference queries for testing the parts of the corpus queries that SQL can express."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, (generate_subscripts(parts, 1) - 1)::INT AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
ahead AS (
    SELECT doc_id, list(number) OVER next AS numbers, list(trimmed) OVER next AS contents
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
          FROM lines)
    WHERE trimmed <> ''
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
repeats AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[size] AS last_line
    FROM ahead, range(1, 4) sizes(size)
    WHERE size <= len(contents)
      AND (size = 3 OR len(regexp_extract_all(array_to_string(contents[:size], ' '), '{_WORD_PATTERN}')) >= 50)
    QUALIFY row_number() OVER (PARTITION BY contents[:size] ORDER BY doc_id, first_line) > 1),
deleted AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM repeats)
SELECT doc_id,
       if(count(gone) = 0, text,
          coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '')) AS text,
       coalesce(list(lines.number ORDER BY number) FILTER (gone), []) AS deleted_lines,
       count(gone) AS n_deleted_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id, documents.text
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WORD_PATTERN}'))
               AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
               AS stretch
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)),
twins AS (
    SELECT doc_id, place FROM windows WHERE len(stretch) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, stretch) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(8) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 10 * n_dup_lines <= 4 * len(lines)
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 10 * len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{{L}}')))
               <= 3 * n_words
           AND 10 * len(list_filter(words, lambda word, i: word = words[i - 1])) <= 3 * n_words
           AND 2 * len(regexp_extract_all(body, '\p{{Lu}}{{2,}}')) <= n_words AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""

RULE_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parsed AS (
    SELECT page_id, coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed LEFT JOIN rules
  ON (host = rule_host OR host LIKE '%.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
