SELECT term, doc, hits FROM compact_index
