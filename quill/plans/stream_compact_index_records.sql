SELECT term, doc, list(struct_pack(line_no := line_no, pos := pos) ORDER BY pos) AS hits FROM compact_record_postings GROUP BY term, doc
