SELECT term, doc, line_no, pos FROM export_postings WHERE fmt = 'tuple'
