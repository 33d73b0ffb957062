WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts
), windows AS (
    SELECT doc_id, pos, word || ' ' || lead(word) OVER doc || ' ' || lead(word, 2) OVER doc AS three
    FROM positions WINDOW doc AS (PARTITION BY doc_id ORDER BY pos)
), repeated AS (
    SELECT doc_id, pos FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT pos + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY ALL
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           length(regexp_replace(text, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT
              + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
              + 4 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
              + 8 * (100 * n_symbols > 25 * n_words)::BIGINT
              + 16 * (word_chars < 2 * n_words)::BIGINT
              + 32 * (word_chars > 15 * n_words)::BIGINT
              + 64 * (100 * n_letters < 60 * word_chars)::BIGINT
              + 128 * (100 * n_capitals > 50 * n_letters)::BIGINT
              + 256 * (n_words > 100000)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 <> 0 AS base_failed, failure_bits & 255 = 0 AS kept, failure_bits
FROM judged
