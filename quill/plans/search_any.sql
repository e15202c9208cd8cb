SELECT doc, line_no, list(pos ORDER BY pos) AS positions FROM postings WHERE regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*') GROUP BY doc, line_no
