SELECT term, path, list(struct_pack(line_no := line_no, pos := pos) ORDER BY line_no, pos) AS hits FROM record_postings GROUP BY term, path
