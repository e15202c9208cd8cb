SELECT p.path, r.line_offset, p.line_no, p.positions, lower(replace(r.line, chr(304), 'i' || chr(775))) AS line_text FROM (SELECT path, line_no, list(pos ORDER BY pos) AS positions FROM record_postings WHERE regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*') GROUP BY path, line_no) p JOIN numbered_records r USING (path, line_no)
