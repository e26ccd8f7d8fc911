"""DuckDB reference SQL for the word counts, named after the queries they validate in tests."""

_WORDS = "(SELECT file_name, unnest(string_split(line, ' ')) AS word FROM text_lines)"

WORD_COUNT_BY_FILE = (
    f"SELECT file_name, word, count(*) AS n FROM {_WORDS} GROUP BY 1, 2"
)

WORD_COUNT_SORTED = f"""
SELECT word, count(*) AS n, rank() OVER (ORDER BY count(*)) AS count_rank
FROM {_WORDS}
GROUP BY 1
ORDER BY n
"""

WORD_COUNT_CONTAINING = f"""
SELECT word, count(*) AS n FROM {_WORDS} WHERE contains(word, 'Nep') GROUP BY 1
"""

TEXT_TOTALS = f"""
SELECT count(DISTINCT file_name) AS file_count, (SELECT count(*) FROM text_lines) AS line_count,
       count(*) AS total_words, count(*) FILTER (word = '') AS empty_words,
       count(DISTINCT word) AS distinct_words
FROM {_WORDS}
"""

DOCUMENTS_WORD_COUNT = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n| '))
                 AS word
      FROM documents WHERE text <> '')
GROUP BY 1
"""
