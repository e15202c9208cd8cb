SELECT (SELECT count(*) FROM corpus) AS files, (SELECT count(DISTINCT doc) FROM corpus) AS documents, (SELECT CAST(coalesce(sum(length(text)), 0) AS BIGINT) FROM corpus) AS characters, (SELECT count(*) FROM lines) AS lines, (SELECT count(*) FROM tokens) AS tokens, (SELECT count(*) FROM postings) AS postings, (SELECT count(*) FROM std_index) AS index_rows, (SELECT count(DISTINCT term) FROM postings) AS terms, (SELECT count(*) FROM compact_postings) AS compact_postings, (SELECT count(DISTINCT term) FROM compact_postings) AS compact_terms
