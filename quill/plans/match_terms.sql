SELECT DISTINCT term FROM postings WHERE regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*')
