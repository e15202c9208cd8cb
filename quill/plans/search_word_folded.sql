SELECT term, doc, hits FROM compact_index WHERE term = lower('That')
