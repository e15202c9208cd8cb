SELECT path, doc, line_offset, line FROM records
