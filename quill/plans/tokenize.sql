SELECT path, doc, line_no, pos, token FROM tokens
