SELECT path, doc, line_no, line_text FROM lines
