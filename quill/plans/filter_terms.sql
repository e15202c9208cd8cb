SELECT path, doc, line_no, pos, term FROM postings
