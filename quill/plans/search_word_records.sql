SELECT path, line_offset, line_no, pos FROM record_postings WHERE term = 'that'
