SELECT
    term,
    row_number() OVER (ORDER BY term) - 1 AS term_index,
    count(*) AS doc_count,
    sum(term_count)::BIGINT AS total_count
FROM {{reviews/positive_term_matrix}}
GROUP BY term
