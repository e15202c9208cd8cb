SELECT path, doc, text, modified_at FROM corpus
