SELECT path, doc, text, updated_at FROM merged_corpus
